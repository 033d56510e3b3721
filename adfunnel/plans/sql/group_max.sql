-- Latest day and event time per source and channel.
SELECT sources, channels, max(bdp_day) AS bdp_day, max(ct) AS ct FROM release_session_log GROUP BY ALL
