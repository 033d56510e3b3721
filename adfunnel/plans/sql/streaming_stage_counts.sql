-- Log rows per day and stage, exact text, NULL stage a group.
SELECT bdp_day, release_status, CAST(count(*) AS BIGINT) AS rows FROM release_session_log GROUP BY ALL
