-- Exposures saved and clicks lost under every daily cap on exposures per device.
WITH log AS (SELECT DISTINCT * FROM release_session_log),
numbered AS (
  SELECT release_session, row_number() OVER (PARTITION BY device_num, bdp_day ORDER BY ct NULLS LAST, release_session) AS n
  FROM log WHERE release_status = '03' AND device_num <> '' AND NOT regexp_full_match(release_session, '0*')
), firsts AS (SELECT release_session, min(n) AS n FROM numbered GROUP BY release_session),
clicks AS (SELECT f.n FROM log JOIN firsts f USING (release_session) WHERE release_status = '04'),
caps AS (SELECT DISTINCT n AS cap FROM numbered)
SELECT CAST(cap AS BIGINT) AS cap,
       (SELECT count(*) FROM numbered WHERE n <= cap) AS exposures_shown, (SELECT count(*) FROM numbered WHERE n > cap) AS exposures_saved,
       (SELECT count(*) FROM clicks WHERE n <= cap) AS clicks_kept, (SELECT count(*) FROM clicks WHERE n > cap) AS clicks_lost
FROM caps
