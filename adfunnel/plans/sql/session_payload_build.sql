-- The session payload table rebuilt from stage-01 rows, unchanged and not deduplicated.
SELECT release_session, exts FROM release_session_log WHERE release_status = '01'
