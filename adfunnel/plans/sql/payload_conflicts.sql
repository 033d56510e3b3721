-- Sessions whose payload table holds two or more distinct payload texts.
SELECT release_session, CAST(count(*) AS BIGINT) AS payload_rows, CAST(count(DISTINCT exts) AS BIGINT) AS distinct_payloads,
       CAST(count(DISTINCT CASE WHEN json_valid(exts) THEN json_extract_string(exts, '$.aid') END) AS BIGINT) AS distinct_aids
FROM session_payload GROUP BY release_session HAVING count(DISTINCT exts) >= 2
