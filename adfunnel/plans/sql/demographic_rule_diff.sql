-- Per day: click-detail rows whose corrected and historical genders disagree (as of 2025).
WITH p AS (
  SELECT l.bdp_day, CASE WHEN json_valid(p.exts) THEN json_extract_string(p.exts, '$.idcard') END AS idcard
  FROM release_session_log l JOIN session_payload p ON l.release_session = p.release_session
  WHERE l.release_status = '04'
), g AS (
  SELECT bdp_day, TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS g_new,
         TRY_CAST(regexp_extract(idcard, '[0-9]{17}([0-9])', 1) AS INTEGER) % 2 AS g_old,
         2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS age
  FROM p
)
SELECT bdp_day, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE g_new IS NOT NULL AND g_old IS NOT NULL AND g_new <> g_old) AS BIGINT) AS gender_differs,
  CAST(count(*) FILTER (WHERE (g_new IS NULL) <> (g_old IS NULL)) AS BIGINT) AS gender_null_one_side,
  CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS age_missing
FROM g GROUP BY bdp_day
