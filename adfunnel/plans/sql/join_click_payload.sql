-- Click rows joined by session to every payload row's JSON text.
SELECT l.release_session, l.release_status, l.device_num, l.device_type, l.sources, l.channels, l.ct, l.bdp_day, p.exts
FROM release_session_log l JOIN session_payload p ON l.release_session = p.release_session WHERE l.release_status = '04'
