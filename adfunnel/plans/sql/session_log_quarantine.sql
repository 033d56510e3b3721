-- Raw log rows the funnel jobs cannot use, with the first failed check as the reason.
WITH r AS (
  SELECT *, CASE
    WHEN release_session IS NULL OR release_session = '' THEN 'empty_session'
    WHEN release_status IS NULL OR release_status NOT IN ('00', '01', '02', '03', '04', '05', '06') THEN 'bad_stage'
    WHEN NOT coalesce(regexp_full_match(bdp_day, '[0-9]{8}') AND strftime(try_strptime(bdp_day, '%Y%m%d'), '%Y%m%d') = bdp_day, false) THEN 'bad_day'
  END AS reason
  FROM release_session_log
)
SELECT * FROM r WHERE reason IS NOT NULL
