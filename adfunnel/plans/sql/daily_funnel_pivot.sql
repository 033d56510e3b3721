-- Row counts of every stage per day, source and channel, side by side.
SELECT bdp_day, sources, channels,
  CAST(count(*) FILTER (WHERE release_status = '00') AS BIGINT) AS s00,
  CAST(count(*) FILTER (WHERE release_status = '01') AS BIGINT) AS s01,
  CAST(count(*) FILTER (WHERE release_status = '02') AS BIGINT) AS s02,
  CAST(count(*) FILTER (WHERE release_status = '03') AS BIGINT) AS s03,
  CAST(count(*) FILTER (WHERE release_status = '04') AS BIGINT) AS s04,
  CAST(count(*) FILTER (WHERE release_status = '05') AS BIGINT) AS s05,
  CAST(count(*) FILTER (WHERE release_status = '06') AS BIGINT) AS s06,
  CAST(count(*) FILTER (WHERE release_status IS NULL OR release_status NOT IN ('00','01','02','03','04','05','06')) AS BIGINT) AS other_count
FROM release_session_log GROUP BY ALL
