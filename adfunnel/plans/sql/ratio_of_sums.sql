-- Clicks over exposures per day and channel.
SELECT bdp_day, channels, CAST(sum(CASE WHEN release_status = '03' THEN 1 ELSE 0 END) AS BIGINT) AS expl,
       CAST(sum(CASE WHEN release_status = '04' THEN 1 ELSE 0 END) AS BIGINT) AS click,
       CAST(sum(CASE WHEN release_status = '04' THEN 1 ELSE 0 END) AS DOUBLE) / nullif(sum(CASE WHEN release_status = '03' THEN 1 ELSE 0 END), 0) AS rate
FROM release_session_log WHERE release_status IN ('03', '04') GROUP BY ALL
