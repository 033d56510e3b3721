-- Registration events with an account id over every subset of source, channel, device type.
WITH reg AS (
  SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id,
         sources, channels, device_type, bdp_day
  FROM release_session_log WHERE release_status = '06'
)
SELECT sources, channels, device_type, CAST(count(user_id) AS BIGINT) AS cnt, bdp_day,
       CAST(GROUPING(sources, channels, device_type) AS BIGINT) AS gid
FROM reg GROUP BY bdp_day, CUBE (sources, channels, device_type)
