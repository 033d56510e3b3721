-- Click-detail rows per day, source, channel, clicker age band and ad (as of 2025).
WITH pairs AS (
  SELECT l.sources, l.channels, l.bdp_day,
         CASE WHEN json_valid(p.exts) THEN p.exts END AS j
  FROM release_session_log l JOIN session_payload p ON l.release_session = p.release_session
  WHERE l.release_status = '04'
), prof AS (
  SELECT sources, channels, bdp_day, json_extract_string(j, '$.idcard') AS idcard, json_extract_string(j, '$.aid') AS aid FROM pairs
), aged AS (SELECT *, CAST(2025 - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age FROM prof)
SELECT sources, channels, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range, aid, CAST(count(*) AS BIGINT) AS click_count, bdp_day
FROM aged GROUP BY ALL
