-- Exposure and click rows per day, source and channel, and those without a customer row.
WITH c AS (SELECT DISTINCT release_session FROM release_session_log WHERE release_status = '01')
SELECT bdp_day, sources, channels, CAST(count(*) AS BIGINT) AS exposure_rows,
       CAST(count(*) FILTER (WHERE c.release_session IS NULL) AS BIGINT) AS unmatched_rows
FROM release_session_log l LEFT JOIN c USING (release_session)
WHERE l.release_status IN ('03', '04') GROUP BY ALL
