-- Click rows per day and those whose session has no payload row.
WITH p AS (SELECT DISTINCT release_session FROM session_payload)
SELECT bdp_day, CAST(count(*) AS BIGINT) AS click_rows,
       CAST(count(*) FILTER (WHERE p.release_session IS NULL) AS BIGINT) AS unmatched_rows
FROM release_session_log l LEFT JOIN p USING (release_session)
WHERE l.release_status = '04' GROUP BY bdp_day
