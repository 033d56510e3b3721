-- Exposure-detail rows with exposure and click flags.
SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day,
       CASE WHEN release_status = '03' THEN 1 ELSE 0 END AS expl, CASE WHEN release_status = '04' THEN 1 ELSE 0 END AS click
FROM release_session_log WHERE release_status IN ('03', '04')
