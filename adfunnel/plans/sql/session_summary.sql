-- One profile row per session: size, time range, days, deepest stage and devices.
SELECT release_session, CAST(count(*) AS BIGINT) AS row_count, min(ct) AS first_ct, max(ct) AS last_ct,
       min(bdp_day) AS first_day, max(bdp_day) AS last_day, CAST(count(DISTINCT bdp_day) AS BIGINT) AS day_count,
       max(CASE WHEN release_status IN ('00','01','02','03','04','05','06') THEN release_status END) AS deepest_stage, CAST(count(DISTINCT device_num) AS BIGINT) AS device_count
FROM release_session_log GROUP BY release_session
