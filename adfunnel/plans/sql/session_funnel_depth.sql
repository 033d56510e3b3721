-- Sessions per first day and deepest stage reached.
WITH s AS (SELECT release_session, min(bdp_day) AS first_day, max(CASE WHEN release_status IN ('00','01','02','03','04','05','06') THEN release_status END) AS deepest_stage FROM release_session_log GROUP BY release_session)
SELECT first_day, deepest_stage, CAST(count(*) AS BIGINT) AS sessions FROM s GROUP BY ALL
