-- Registrations with an account per stage-03 row, per day, source, channel and device type.
WITH r AS (
  SELECT bdp_day, sources, channels, device_type, release_status,
         CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id
  FROM release_session_log WHERE release_status IN ('03', '06')
), g AS (
  SELECT bdp_day, sources, channels, device_type,
         CAST(count(*) FILTER (WHERE release_status = '03') AS BIGINT) AS exposures,
         CAST(count(*) FILTER (WHERE release_status = '06' AND user_id IS NOT NULL) AS BIGINT) AS registrations
  FROM r GROUP BY ALL
)
SELECT *, CAST(registrations AS DOUBLE) / nullif(CAST(exposures AS DOUBLE), 0) AS rate
FROM g WHERE exposures > 0 OR registrations > 0
