-- Exposure detail: stage-03 and stage-04 rows without payload.
SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
FROM release_session_log
WHERE release_status IN ('03', '04')
