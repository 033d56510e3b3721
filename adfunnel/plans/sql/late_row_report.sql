-- Rows per arrival day and UTC event day, with the lag in days.
WITH d AS (
  SELECT bdp_day, DATE '1970-01-01' + CAST(floor(ct / 86400000) AS INTEGER) AS ed FROM release_session_log WHERE ct IS NOT NULL
)
SELECT bdp_day, strftime(ed, '%Y%m%d') AS event_day,
       CAST(date_diff('day', ed, TRY_CAST(try_strptime(bdp_day, '%Y%m%d') AS DATE)) AS INTEGER) AS lag_days,
       CAST(count(*) AS BIGINT) AS rows
FROM d GROUP BY bdp_day, ed
