-- Log rows per day over every subset of source, channel and device type.
SELECT sources, channels, device_type, CAST(count(*) AS BIGINT) AS rows, bdp_day,
       CAST(GROUPING(sources, channels, device_type) AS BIGINT) AS gid
FROM release_session_log GROUP BY bdp_day, CUBE (sources, channels, device_type)
