-- Time from first exposure to first click per session, summarized per first day.
WITH s AS (
  SELECT release_session, min(bdp_day) AS first_day,
         min(ct) FILTER (WHERE release_status = '04') - min(ct) FILTER (WHERE release_status = '03') AS ttc
  FROM release_session_log GROUP BY release_session
)
SELECT first_day, CAST(count(*) AS BIGINT) AS sessions, CAST(avg(ttc) AS DOUBLE) AS mean_ms,
       CAST(min(ttc) AS BIGINT) AS min_ms, CAST(max(ttc) AS BIGINT) AS max_ms,
       CAST(count(*) FILTER (WHERE ttc < 0) AS BIGINT) AS negative
FROM s WHERE ttc IS NOT NULL GROUP BY first_day
