-- Stage-03 rows per day, source and channel against the previous calendar day.
WITH daily AS (
  SELECT bdp_day, sources, channels, CAST(count(*) AS BIGINT) AS expl, CAST(strptime(bdp_day, '%Y%m%d') AS DATE) AS d
  FROM release_session_log WHERE release_status = '03' GROUP BY ALL
)
SELECT a.bdp_day, a.sources, a.channels, a.expl, CAST(coalesce(b.expl, 0) AS BIGINT) AS prev_expl,
       CAST(a.expl - coalesce(b.expl, 0) AS BIGINT) AS change,
       CAST(a.expl - coalesce(b.expl, 0) AS DOUBLE) / nullif(CAST(coalesce(b.expl, 0) AS DOUBLE), 0) AS change_rate
FROM daily a LEFT JOIN daily b
  ON a.sources IS NOT DISTINCT FROM b.sources AND a.channels IS NOT DISTINCT FROM b.channels AND b.d = a.d - 1
