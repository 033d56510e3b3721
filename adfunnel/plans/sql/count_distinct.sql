-- Distinct devices and sessions per day.
SELECT bdp_day, CAST(count(DISTINCT device_num) AS BIGINT) AS devices, CAST(count(DISTINCT release_session) AS BIGINT) AS sessions
FROM release_session_log GROUP BY ALL
