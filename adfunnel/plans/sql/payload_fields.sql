-- Customer and registration rows with every payload key as a column.
SELECT release_session, release_status, bdp_day, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.idcard') END AS idcard, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.area_code') END AS area_code, CASE WHEN json_valid(exts) THEN coalesce(nullif(regexp_extract(exts, '"longitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(exts, '$.longitude')) END AS longitude, CASE WHEN json_valid(exts) THEN coalesce(nullif(regexp_extract(exts, '"latitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1), ''), json_extract_string(exts, '$.latitude')) END AS latitude, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.matter_id') END AS matter_id, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.model_code') END AS model_code, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.model_version') END AS model_version, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.aid') END AS aid, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_register
FROM release_session_log WHERE release_status IN ('01', '06')
