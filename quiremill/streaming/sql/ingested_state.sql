-- uses: key_results
-- The state table after all deliveries are served, but for the wording of errors.
WITH served AS (
    SELECT s3_key, max(pages) AS pages, count(*) FILTER (status = 'failed') AS failures
    FROM key_results WHERE status <> 'skipped' GROUP BY s3_key
)
SELECT s3_key, status, attempts, pages_processed, total_pages, 0 AS stored_pages
    FROM file_state ANTI JOIN served USING (s3_key)
UNION ALL
SELECT s3_key, CASE WHEN failures = 0 THEN 'done' ELSE 'failed' END, coalesce(attempts, 0) + failures,
    coalesce(pages_processed, 0) + coalesce(pages, 0), coalesce(pages, total_pages), coalesce(pages, 0)
FROM served LEFT JOIN file_state USING (s3_key)
