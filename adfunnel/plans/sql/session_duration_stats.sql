-- Sessions, mean and longest duration, and single-instant sessions per first day.
WITH s AS (SELECT release_session, min(bdp_day) AS first_day, max(ct) - min(ct) AS duration_ms FROM release_session_log GROUP BY release_session)
SELECT first_day, CAST(count(*) AS BIGINT) AS sessions, CAST(avg(duration_ms) AS DOUBLE) AS mean_ms,
       CAST(max(duration_ms) AS BIGINT) AS max_ms, CAST(count(*) FILTER (WHERE duration_ms = 0) AS BIGINT) AS single_time
FROM s WHERE duration_ms IS NOT NULL GROUP BY first_day
