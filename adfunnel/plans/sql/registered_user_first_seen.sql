-- When, where and through which source each registered account first appeared.
WITH reg AS (
  SELECT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id, *
  FROM release_session_log WHERE release_status = '06'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ct ASC NULLS LAST, bdp_day ASC NULLS LAST, release_session ASC NULLS LAST, device_num ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n
  FROM reg WHERE user_id IS NOT NULL AND user_id <> ''
), s AS (SELECT user_id, count(DISTINCT release_session) AS sessions FROM reg WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id)
SELECT user_id, release_session AS first_session, device_num AS first_device, sources AS first_source, bdp_day AS first_day,
       ct AS first_ct, CAST(n AS BIGINT) AS registrations, CAST(sessions AS BIGINT) AS sessions
FROM r JOIN s USING (user_id) WHERE rn = 1
