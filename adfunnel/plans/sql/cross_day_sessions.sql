-- Sessions stored under two or more days.
SELECT release_session, min(bdp_day) AS first_day, max(bdp_day) AS last_day, CAST(count(DISTINCT bdp_day) AS BIGINT) AS day_count,
       CAST(count(*) AS BIGINT) AS row_count, coalesce(bool_or(release_status = '01'), false) AS has_customer
FROM release_session_log GROUP BY release_session HAVING count(DISTINCT bdp_day) >= 2
