-- uses: listed_keys
SELECT s3_key, CASE WHEN f.status = 'done' THEN 'skipped' WHEN verdict = 'ok' THEN 'success'
    ELSE 'failed' END AS status,
    CASE WHEN f.status = 'done' THEN 'already_done' ELSE nullif(coalesce(verdict, 'missing'), 'ok') END AS reason,
    CASE WHEN reason IS NULL THEN pages END AS pages
FROM listed_keys LEFT JOIN file_state f USING (s3_key) LEFT JOIN pdf_verdicts USING (s3_key)
