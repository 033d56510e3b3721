-- A projection with renamed, computed and reordered columns.
SELECT bdp_day, release_session AS session, release_status AS stage, coalesce(sources, '') AS sources, ct // 1000 AS ct_seconds
FROM release_session_log
