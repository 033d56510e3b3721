-- Registration events versus distinct accounts per day, source, channel and device type.
WITH reg AS (
  SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id, *
  FROM release_session_log WHERE release_status = '06'
)
SELECT bdp_day, sources, channels, device_type, CAST(count(user_id) AS BIGINT) AS registrations,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS missing_user
FROM reg GROUP BY ALL
