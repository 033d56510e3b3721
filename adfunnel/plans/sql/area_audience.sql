-- Devices, rows and distinct id texts per day and area code among customer rows.
WITH cust AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels, idcard,
         CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
         area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
  FROM (
    SELECT *, json_extract_string(j, '$.idcard') AS idcard, json_extract_string(j, '$.area_code') AS area_code, coalesce(nullif(regexp_extract(j, '"longitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.longitude')) AS longitude, coalesce(nullif(regexp_extract(j, '"latitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.latitude')) AS latitude, json_extract_string(j, '$.matter_id') AS matter_id, json_extract_string(j, '$.model_code') AS model_code, json_extract_string(j, '$.model_version') AS model_version, json_extract_string(j, '$.aid') AS aid
    FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j
          FROM release_session_log WHERE release_status = '01')
  )
)
SELECT bdp_day, area_code, CAST(count(DISTINCT device_num) AS BIGINT) AS devices, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT idcard) AS BIGINT) AS people
FROM cust GROUP BY bdp_day, area_code
