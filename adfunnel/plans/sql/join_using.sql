-- Registration rows joined by session to the session's customer rows.
SELECT r.release_session, CASE WHEN json_valid(r.exts) THEN json_extract_string(r.exts, '$.user_register') END AS user_id, r.bdp_day, c.device_num
FROM release_session_log r JOIN release_session_log c ON r.release_session = c.release_session
WHERE r.release_status = '06' AND c.release_status = '01'
