-- The ten ads with the most click-detail rows per day, ties to the smaller ad id.
WITH pairs AS (
  SELECT l.bdp_day, CASE WHEN json_valid(p.exts) THEN json_extract_string(p.exts, '$.aid') END AS aid
  FROM release_session_log l JOIN session_payload p ON l.release_session = p.release_session
  WHERE l.release_status = '04'
), counts AS (
  SELECT bdp_day, aid, CAST(count(*) AS BIGINT) AS click_count FROM pairs WHERE aid IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT bdp_day, CAST(row_number() OVER (PARTITION BY bdp_day ORDER BY click_count DESC, aid ASC) AS INTEGER) AS rank,
         aid, click_count FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
