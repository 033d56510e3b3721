-- Devices of each first-seen day that have rows again on each later calendar day.
WITH a AS (SELECT DISTINCT device_num, bdp_day FROM release_session_log WHERE device_num IS NOT NULL),
c AS (SELECT device_num, bdp_day, min(bdp_day) OVER (PARTITION BY device_num) AS cohort_day FROM a)
SELECT cohort_day, CAST(date_diff('day', CAST(strptime(cohort_day, '%Y%m%d') AS DATE), CAST(strptime(bdp_day, '%Y%m%d') AS DATE)) AS INTEGER) AS day_offset,
       CAST(count(*) AS BIGINT) AS devices
FROM c GROUP BY ALL
