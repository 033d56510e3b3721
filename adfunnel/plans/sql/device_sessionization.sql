-- Visits per device rebuilt from event times with a 30-minute inactivity gap.
WITH r AS (SELECT * FROM release_session_log WHERE device_num IS NOT NULL AND ct IS NOT NULL),
t AS (SELECT DISTINCT device_num, ct FROM r),
s AS (SELECT device_num, ct, CASE WHEN lag(ct) OVER w IS NULL OR ct - lag(ct) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY device_num ORDER BY ct)),
v AS (SELECT device_num, ct, CAST(sum(st) OVER (PARTITION BY device_num ORDER BY ct ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS visit FROM s)
SELECT device_num, visit, min(r.ct) AS start_ct, max(r.ct) AS end_ct, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT release_session) AS BIGINT) AS release_sessions,
       CAST(count(*) FILTER (WHERE release_status = '03') AS BIGINT) AS exposures
FROM r JOIN v USING (device_num, ct) GROUP BY device_num, visit
