-- The log rows of the first seven calendar days.
WITH b AS (SELECT min(bdp_day) AS lo FROM release_session_log)
SELECT l.* FROM release_session_log l, b
WHERE l.bdp_day >= b.lo AND l.bdp_day < strftime(CAST(strptime(b.lo, '%Y%m%d') AS DATE) + 7, '%Y%m%d')
