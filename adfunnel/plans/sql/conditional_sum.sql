-- Exposures and clicks per day from stage flags.
SELECT bdp_day, CAST(sum(CASE WHEN release_status = '03' THEN 1 ELSE 0 END) AS BIGINT) AS expl,
       CAST(sum(CASE WHEN release_status = '04' THEN 1 ELSE 0 END) AS BIGINT) AS click
FROM release_session_log WHERE release_status IN ('03', '04') GROUP BY ALL
