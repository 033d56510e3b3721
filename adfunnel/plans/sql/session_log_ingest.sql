-- Raw log rows fit for the funnel jobs: non-empty session, exact stage code, real yyyyMMdd day.
SELECT * FROM release_session_log
WHERE release_session <> ''
  AND release_status IN ('00', '01', '02', '03', '04', '05', '06')
  AND regexp_full_match(bdp_day, '[0-9]{8}')
  AND strftime(try_strptime(bdp_day, '%Y%m%d'), '%Y%m%d') = bdp_day
