-- Registration detail: stage-06 rows with the account id from payload key user_register.
SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id,
       release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
FROM release_session_log
WHERE release_status = '06'
