-- One headline row per day: stage volumes, distinct devices and sessions, click-through.
SELECT bdp_day,
  CAST(count(*) FILTER (WHERE release_status = '01') AS BIGINT) AS customers,
  CAST(count(*) FILTER (WHERE release_status = '03') AS BIGINT) AS exposures,
  CAST(count(*) FILTER (WHERE release_status = '04') AS BIGINT) AS clicks,
  CAST(count(*) FILTER (WHERE release_status = '06' AND (CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END) IS NOT NULL) AS BIGINT) AS registrations,
  CAST(count(DISTINCT device_num) AS BIGINT) AS devices,
  CAST(count(DISTINCT release_session) AS BIGINT) AS sessions,
  CAST(count(*) FILTER (WHERE release_status = '04') AS DOUBLE) / nullif(CAST(count(*) FILTER (WHERE release_status = '03') AS DOUBLE), 0) AS ctr
FROM release_session_log GROUP BY bdp_day
