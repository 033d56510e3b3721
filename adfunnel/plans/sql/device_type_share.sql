-- Share of exposure-detail rows by device type within each day and source.
WITH c AS (
  SELECT bdp_day, sources, device_type, CAST(count(*) AS BIGINT) AS rows
  FROM release_session_log WHERE release_status IN ('03', '04') GROUP BY ALL
)
SELECT bdp_day, sources, device_type, rows,
       CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY bdp_day, sources) AS share
FROM c
