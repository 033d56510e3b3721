-- Share of bidding sessions per day, source and channel with an exposure on any day.
WITH bids AS (
  SELECT DISTINCT bdp_day, sources, channels, release_session FROM release_session_log WHERE release_status = '02'
), won AS (
  SELECT DISTINCT release_session FROM release_session_log WHERE release_status = '03'
)
SELECT bdp_day, sources, channels, CAST(count(*) AS BIGINT) AS bid_sessions,
       CAST(count(w.release_session) AS BIGINT) AS won_sessions,
       CAST(count(w.release_session) AS DOUBLE) / count(*) AS win_rate
FROM bids b LEFT JOIN won w USING (release_session) GROUP BY ALL
