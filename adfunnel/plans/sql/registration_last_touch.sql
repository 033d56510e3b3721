-- Each registration with its device's latest exposure at most seven days earlier.
WITH reg AS (
  SELECT row_number() OVER () AS rid, CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.user_register') END AS user_id,
         release_session, ct, bdp_day, device_num
  FROM release_session_log WHERE release_status = '06'
), regs AS (SELECT * FROM reg WHERE user_id IS NOT NULL),
e AS (SELECT device_num, ct, release_session, sources, channels FROM release_session_log
      WHERE release_status = '03' AND device_num IS NOT NULL AND ct IS NOT NULL),
c AS (
  SELECT r.rid, e.release_session AS touch_session, e.sources AS touch_source, e.channels AS touch_channel, e.ct AS touch_ct,
         row_number() OVER (PARTITION BY r.rid ORDER BY e.ct DESC, e.release_session DESC NULLS LAST, e.sources DESC NULLS LAST, e.channels DESC NULLS LAST) AS rn
  FROM regs r JOIN e ON r.device_num = e.device_num AND e.ct <= r.ct AND e.ct >= r.ct - 604800000
)
SELECT user_id, release_session, ct, bdp_day, touch_session, touch_source, touch_channel, touch_ct
FROM regs LEFT JOIN (SELECT * FROM c WHERE rn = 1) USING (rid)
