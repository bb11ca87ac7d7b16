-- uses: typed_state
SELECT s3_key, CASE WHEN verdict = 'ok' THEN 'replaced' ELSE 'kept' END AS action, count(doc_id) AS old_rows,
    CASE WHEN verdict = 'ok' THEN pages ELSE old_rows END AS rows_now
FROM pdf_objects JOIN typed_state USING (s3_key) JOIN pdf_verdicts USING (s3_key) LEFT JOIN chunk_pages
    ON doc_id = s3_key
WHERE status = 'done' AND (last_updated IS NULL OR last_modified > last_updated)
GROUP BY s3_key, verdict, pages
