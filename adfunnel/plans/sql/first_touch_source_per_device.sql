-- The source and channel of each device's first row, and its first registration day.
WITH r AS (
  SELECT device_num, sources, channels, ct, bdp_day,
         row_number() OVER (PARTITION BY device_num ORDER BY ct ASC NULLS LAST, bdp_day ASC NULLS LAST,
                            release_session ASC NULLS LAST, sources ASC NULLS LAST, channels ASC NULLS LAST) AS rn
  FROM release_session_log WHERE device_num IS NOT NULL
), reg AS (
  SELECT device_num, min(bdp_day) AS first_registration_day FROM release_session_log
  WHERE release_status = '06' AND (CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END) IS NOT NULL
  GROUP BY device_num
)
SELECT r.device_num, sources AS first_source, channels AS first_channel, ct AS first_ct, bdp_day AS first_day, first_registration_day
FROM r LEFT JOIN reg USING (device_num) WHERE rn = 1
