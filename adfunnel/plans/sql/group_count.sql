-- Rows and device-bearing rows per day and stage.
SELECT bdp_day, release_status, CAST(count(*) AS BIGINT) AS rows, CAST(count(device_num) AS BIGINT) AS device_rows
FROM release_session_log GROUP BY ALL
