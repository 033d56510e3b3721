-- Per day: rows, distinct rows, repeats and the most copies of one row.
WITH c AS (SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day, count(*) AS copies FROM release_session_log GROUP BY ALL)
SELECT bdp_day, CAST(sum(copies) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS duplicate_rows, CAST(max(copies) AS BIGINT) AS max_copies
FROM c GROUP BY bdp_day
