-- Click-through figures that change when replayed log rows count once.
WITH versions AS (
  SELECT 'published' AS v, * FROM release_session_log
  UNION ALL
  SELECT 'corrected' AS v, * FROM (SELECT DISTINCT * FROM release_session_log)
), reports AS (
  SELECT e.v, e.bdp_day, e.sources, e.channels, e.device_type,
         CAST(count(*) FILTER (e.release_status = '03') AS BIGINT) AS expl,
         CAST(count(*) FILTER (e.release_status = '04') AS DOUBLE) / nullif(CAST(count(*) FILTER (e.release_status = '03') AS DOUBLE), 0) AS rate
  FROM versions e JOIN versions c ON e.v = c.v AND e.release_session = c.release_session AND c.release_status = '01'
  WHERE e.release_status IN ('03', '04')
  GROUP BY ALL
)
SELECT p.bdp_day, p.sources, p.channels, p.device_type, p.expl AS published_expl, c.expl AS corrected_expl,
       p.rate AS published_rate, c.rate AS corrected_rate
FROM (SELECT * FROM reports WHERE v = 'published') p
JOIN (SELECT * FROM reports WHERE v = 'corrected') c
  ON p.bdp_day IS NOT DISTINCT FROM c.bdp_day AND p.sources IS NOT DISTINCT FROM c.sources
 AND p.channels IS NOT DISTINCT FROM c.channels AND p.device_type IS NOT DISTINCT FROM c.device_type
WHERE p.expl <> c.expl OR p.rate IS DISTINCT FROM c.rate
