-- Click-through per targeting model version with the limits of a 95 % interval over sessions.
WITH customers AS (
  SELECT release_session, ct, json_extract_string(j, '$.model_code') AS model_code, json_extract_string(j, '$.model_version') AS model_version
  FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j FROM release_session_log WHERE release_status = '01')
), models AS (
  SELECT * FROM customers WHERE NOT regexp_full_match(release_session, '0*')
  QUALIFY row_number() OVER (PARTITION BY release_session ORDER BY ct NULLS LAST, model_code NULLS LAST, model_version NULLS LAST) = 1
), events AS (
  SELECT release_session, CAST(count(*) FILTER (release_status = '03') AS DOUBLE) AS e, CAST(count(*) FILTER (release_status = '04') AS DOUBLE) AS c
  FROM release_session_log WHERE release_status IN ('03', '04') GROUP BY release_session
), sessions AS (SELECT * FROM models JOIN events USING (release_session)),
rates AS (
  SELECT model_code, model_version, count(*) AS sessions, CAST(sum(e) AS BIGINT) AS exposures, CAST(sum(c) AS BIGINT) AS clicks, sum(c) / nullif(sum(e), 0) AS rate
  FROM sessions GROUP BY ALL
), spreads AS (
  SELECT r.*, 1.96 * sqrt((SELECT sum((c - r.rate * e) ** 2) FROM sessions s WHERE s.model_code IS NOT DISTINCT FROM r.model_code AND s.model_version IS NOT DISTINCT FROM r.model_version)) / nullif(exposures, 0) AS h
  FROM rates r
)
SELECT model_code, model_version, sessions, exposures, clicks, rate, rate - h AS lower, rate + h AS upper FROM spreads
