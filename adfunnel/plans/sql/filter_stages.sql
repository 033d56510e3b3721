-- The log rows of stages 03 and 04.
SELECT * FROM release_session_log WHERE release_status IN ('03', '04')
