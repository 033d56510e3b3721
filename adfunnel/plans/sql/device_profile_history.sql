-- Versions of (idcard, area_code) per device with validity intervals.
WITH cust AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels, idcard,
         CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
         area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
  FROM (
    SELECT *, json_extract_string(j, '$.idcard') AS idcard, json_extract_string(j, '$.area_code') AS area_code, coalesce(nullif(regexp_extract(j, '"longitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.longitude')) AS longitude, coalesce(nullif(regexp_extract(j, '"latitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.latitude')) AS latitude, json_extract_string(j, '$.matter_id') AS matter_id, json_extract_string(j, '$.model_code') AS model_code, json_extract_string(j, '$.model_version') AS model_version, json_extract_string(j, '$.aid') AS aid
    FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j
          FROM release_session_log WHERE release_status = '01')
  )
), o AS (
  SELECT device_num, ct, idcard, area_code,
         row_number() OVER (PARTITION BY device_num ORDER BY ct, bdp_day NULLS FIRST, release_session NULLS FIRST, idcard NULLS FIRST, area_code NULLS FIRST) AS pos
  FROM cust WHERE device_num IS NOT NULL AND ct IS NOT NULL
), s AS (
  SELECT *, CASE WHEN pos = 1 OR idcard IS DISTINCT FROM lag(idcard) OVER w OR area_code IS DISTINCT FROM lag(area_code) OVER w THEN 1 ELSE 0 END AS st
  FROM o WINDOW w AS (PARTITION BY device_num ORDER BY pos)
), v AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY device_num ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS version FROM s
), g AS (
  SELECT device_num, version, any_value(idcard) AS idcard, any_value(area_code) AS area_code, min(ct) AS valid_from, CAST(count(*) AS BIGINT) AS rows
  FROM v GROUP BY device_num, version
)
SELECT device_num, version, idcard, area_code, valid_from,
       lead(valid_from) OVER (PARTITION BY device_num ORDER BY version) AS valid_to, rows,
       lead(valid_from) OVER (PARTITION BY device_num ORDER BY version) IS NULL AS is_current
FROM g
