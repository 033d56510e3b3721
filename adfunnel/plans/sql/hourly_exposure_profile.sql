-- Stage-03 rows and distinct devices per day and UTC hour of the event time.
SELECT bdp_day, CAST(((ct // 3600000) % 24 + 24) % 24 AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS exposures,
       CAST(count(DISTINCT device_num) AS BIGINT) AS devices
FROM release_session_log WHERE release_status = '03' AND ct IS NOT NULL GROUP BY ALL
