-- Sessions with click rows and no exposure row on any day.
SELECT release_session, CAST(count(*) FILTER (WHERE release_status = '04') AS BIGINT) AS click_rows,
       min(bdp_day) FILTER (WHERE release_status = '04') AS first_click_day,
       min(device_num) FILTER (WHERE release_status = '04') AS device_num
FROM release_session_log WHERE release_status IN ('03', '04')
GROUP BY release_session
HAVING count(*) FILTER (WHERE release_status = '04') > 0 AND count(*) FILTER (WHERE release_status = '03') = 0
