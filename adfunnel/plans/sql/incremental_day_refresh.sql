-- Output days to recompute when the latest arrival day lands.
WITH nd AS (SELECT max(bdp_day) AS d FROM release_session_log),
outs AS (SELECT unnest(['customer_detail', 'exposure_detail', 'click_detail', 'registration_detail', 'customer_summary',
                        'customer_cube', 'exposure_summary', 'exposure_cube', 'click_summary', 'registration_cube']) AS output),
cs AS (SELECT DISTINCT release_session FROM release_session_log, nd WHERE bdp_day = nd.d AND release_status = '01'),
ed AS (
  SELECT DISTINCT l.bdp_day FROM release_session_log l JOIN cs USING (release_session), nd
  WHERE l.release_status IN ('03', '04') AND l.bdp_day <> nd.d
)
SELECT output, nd.d AS bdp_day, 'new_day' AS reason FROM outs, nd
UNION ALL
SELECT o.output, ed.bdp_day, 'session_match' AS reason
FROM (SELECT unnest(['exposure_summary', 'exposure_cube']) AS output) o, ed
