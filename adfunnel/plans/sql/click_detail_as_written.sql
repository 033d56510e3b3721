-- Click detail with the historical demographics: scaled age and check-digit parity (as of 2025).
WITH pairs AS (
  SELECT l.release_session, l.release_status, l.device_num, l.device_type, l.sources, l.channels,
         CASE WHEN json_valid(p.exts) THEN p.exts END AS j, l.ct, l.bdp_day
  FROM release_session_log l JOIN session_payload p ON l.release_session = p.release_session
  WHERE l.release_status = '04'
), prof AS (
  SELECT release_session, release_status, device_num, device_type, sources, channels, json_extract_string(j, '$.idcard') AS idcard, json_extract_string(j, '$.area_code') AS area_code, coalesce(nullif(regexp_extract(j, '"longitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.longitude')) AS longitude, coalesce(nullif(regexp_extract(j, '"latitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(j, '$.latitude')) AS latitude, json_extract_string(j, '$.matter_id') AS matter_id, json_extract_string(j, '$.model_code') AS model_code, json_extract_string(j, '$.model_version') AS model_version, json_extract_string(j, '$.aid') AS aid, ct, bdp_day
  FROM pairs
)
SELECT release_session, release_status, device_num, device_type, sources, channels, idcard,
       CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})[0-9]{4}', 1) AS INTEGER) AS DOUBLE) / 10000.0 AS age,
       CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{17}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
       area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
FROM prof
