-- The log rows of stage 01, compared exactly.
SELECT * FROM release_session_log WHERE release_status = '01'
