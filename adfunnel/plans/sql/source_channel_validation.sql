-- Log rows per day, source and channel whose pair is not an active map entry, with the reason.
WITH m AS (SELECT sources, channels, max(CAST(is_active AS INTEGER)) AS active FROM source_channel_map GROUP BY ALL),
j AS (
  SELECT l.bdp_day, l.sources, l.channels, m.active FROM release_session_log l
  LEFT JOIN m ON l.sources = m.sources AND l.channels = m.channels
)
SELECT bdp_day, sources, channels, CAST(count(*) AS BIGINT) AS rows,
       CASE WHEN active = 0 THEN 'inactive' ELSE 'unknown' END AS reason
FROM j WHERE coalesce(active, 0) = 0 GROUP BY ALL
