-- The customer audience over every subset of six dimensions, per day, with the grouping id.
WITH cust AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels, idcard,
         CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
         area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
  FROM (
    SELECT *, json_extract_string(j, '$.idcard') AS idcard, json_extract_string(j, '$.area_code') AS area_code, coalesce(nullif(regexp_extract(j, '"longitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.longitude')) AS longitude, coalesce(nullif(regexp_extract(j, '"latitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.latitude')) AS latitude, json_extract_string(j, '$.matter_id') AS matter_id, json_extract_string(j, '$.model_code') AS model_code, json_extract_string(j, '$.model_version') AS model_version, json_extract_string(j, '$.aid') AS aid
    FROM (SELECT *, CASE WHEN json_valid(exts) THEN exts END AS j
          FROM release_session_log WHERE release_status = '01')
  )
), banded AS (SELECT *, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range FROM cust)
SELECT sources, channels, device_type, age_range, gender, area_code,
       CAST(count(DISTINCT device_num) AS BIGINT) AS user_count, CAST(count(device_num) AS BIGINT) AS total_count,
       bdp_day, CAST(GROUPING(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS gid
FROM banded
GROUP BY bdp_day, CUBE (sources, channels, device_type, age_range, gender, area_code)
