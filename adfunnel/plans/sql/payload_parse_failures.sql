-- Customer and registration rows per day and stage by payload state: missing, invalid, empty object, parsed.
WITH r AS (
  SELECT bdp_day, release_status,
         CASE WHEN exts IS NULL THEN 'missing'
              WHEN NOT json_valid(exts) THEN 'invalid'
              WHEN json_type(exts) <> 'OBJECT' THEN 'invalid'
              WHEN len(json_keys(exts)) = 0 THEN 'empty_object'
              ELSE 'parsed' END AS state
  FROM release_session_log WHERE release_status IN ('01', '06')
)
SELECT bdp_day, release_status, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE state = 'missing') AS BIGINT) AS missing,
  CAST(count(*) FILTER (WHERE state = 'invalid') AS BIGINT) AS invalid,
  CAST(count(*) FILTER (WHERE state = 'empty_object') AS BIGINT) AS empty_object,
  CAST(count(*) FILTER (WHERE state = 'parsed') AS BIGINT) AS parsed
FROM r GROUP BY ALL
