-- The log's funnel columns.
SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day FROM release_session_log
