-- Daily registration events and their running total per source and channel.
WITH reg AS (
  SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id, *
  FROM release_session_log WHERE release_status = '06'
), d AS (
  SELECT sources, channels, bdp_day, CAST(count(user_id) AS BIGINT) AS registrations FROM reg GROUP BY ALL
)
SELECT *, CAST(sum(registrations) OVER (PARTITION BY sources, channels ORDER BY bdp_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative
FROM d
