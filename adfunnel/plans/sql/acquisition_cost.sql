-- Spend on won bids per day, source and channel, with cost per click and per registration.
WITH log AS (
  SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day FROM release_session_log
), won AS (
  SELECT DISTINCT release_session FROM release_session_log WHERE release_status = '03'
), rows AS (
  SELECT bdp_day, sources, channels, release_status,
         release_status = '02' AND release_session IN (SELECT release_session FROM won) AS is_won,
         CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.bid_price') END AS price,
         CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id
  FROM log WHERE release_status IN ('02', '04', '06')
), priced AS (
  SELECT * REPLACE (CASE WHEN regexp_full_match(price, '[0-9]+(\.[0-9]+)?') THEN CAST(price AS DOUBLE) END AS price) FROM rows
), sums AS (
  SELECT bdp_day, sources, channels,
         count(*) FILTER (WHERE is_won) AS won_bids,
         count(*) FILTER (WHERE is_won AND price IS NULL) AS unpriced_bids,
         coalesce(sum(price) FILTER (WHERE is_won), 0) AS spend,
         count(*) FILTER (WHERE release_status = '04') AS clicks,
         count(user_id) FILTER (WHERE release_status = '06') AS registrations
  FROM priced GROUP BY ALL
)
SELECT *, spend / nullif(clicks, 0) AS cost_per_click, spend / nullif(registrations, 0) AS cost_per_registration FROM sums
