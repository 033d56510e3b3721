-- Distinct sessions reaching exposure, click, arrival and registration per day, source, channel.
WITH g AS (
  SELECT bdp_day, sources, channels,
    CAST(count(DISTINCT release_session) FILTER (WHERE release_status = '03') AS BIGINT) AS exposed,
    CAST(count(DISTINCT release_session) FILTER (WHERE release_status = '04') AS BIGINT) AS clicked,
    CAST(count(DISTINCT release_session) FILTER (WHERE release_status = '05') AS BIGINT) AS arrived,
    CAST(count(DISTINCT release_session) FILTER (WHERE release_status = '06') AS BIGINT) AS registered
  FROM release_session_log WHERE release_status IN ('03', '04', '05', '06') GROUP BY ALL
)
SELECT *, CAST(clicked AS DOUBLE) / nullif(exposed, 0) AS click_rate,
       CAST(arrived AS DOUBLE) / nullif(clicked, 0) AS arrive_rate,
       CAST(registered AS DOUBLE) / nullif(arrived, 0) AS register_rate
FROM g
