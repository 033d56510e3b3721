-- Devices with more than 1000 rows on a day, their sessions and share of the day's rows.
WITH d AS (SELECT bdp_day, count(*) AS day_rows FROM release_session_log GROUP BY bdp_day),
g AS (
  SELECT bdp_day, device_num, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT release_session) AS BIGINT) AS sessions
  FROM release_session_log WHERE device_num IS NOT NULL GROUP BY ALL HAVING count(*) > 1000
)
SELECT g.bdp_day, device_num, rows, sessions, CAST(rows AS DOUBLE) / day_rows AS share FROM g JOIN d USING (bdp_day)
