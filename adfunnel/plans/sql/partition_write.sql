-- The exposure detail as stored and read back.
SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
FROM release_session_log
WHERE release_status IN ('03', '04')
