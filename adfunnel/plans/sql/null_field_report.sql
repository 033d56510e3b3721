-- Per day: rows, NULLs per column, empty session and device texts.
SELECT bdp_day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE release_status IS NULL) AS BIGINT) AS null_status,
  CAST(count(*) FILTER (WHERE device_num IS NULL) AS BIGINT) AS null_device,
  CAST(count(*) FILTER (WHERE device_type IS NULL) AS BIGINT) AS null_device_type,
  CAST(count(*) FILTER (WHERE sources IS NULL) AS BIGINT) AS null_sources,
  CAST(count(*) FILTER (WHERE channels IS NULL) AS BIGINT) AS null_channels,
  CAST(count(*) FILTER (WHERE exts IS NULL) AS BIGINT) AS null_exts,
  CAST(count(*) FILTER (WHERE ct IS NULL) AS BIGINT) AS null_ct,
  CAST(count(*) FILTER (WHERE release_session = '') AS BIGINT) AS empty_session,
  CAST(count(*) FILTER (WHERE device_num = '') AS BIGINT) AS empty_device
FROM release_session_log GROUP BY bdp_day
