-- Activity of every device over the whole log.
SELECT device_num, CAST(count(DISTINCT bdp_day) AS BIGINT) AS active_days, CAST(count(DISTINCT release_session) AS BIGINT) AS sessions,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE release_status = '03') AS BIGINT) AS exposures,
       CAST(count(*) FILTER (WHERE release_status = '04') AS BIGINT) AS clicks, min(bdp_day) AS first_day, max(bdp_day) AS last_day
FROM release_session_log WHERE device_num IS NOT NULL GROUP BY device_num
