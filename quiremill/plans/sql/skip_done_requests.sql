-- uses: explode_keys
SELECT DISTINCT k.s3_key, f.s3_key IS NOT NULL AS known, status, attempts,
    CASE WHEN status = 'done' THEN 'skipped' ELSE 'todo' END AS decision,
    CASE WHEN status = 'done' THEN 'already_done' END AS reason
FROM explode_keys k LEFT JOIN file_state f ON k.s3_key = f.s3_key
