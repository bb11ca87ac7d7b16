-- uses: state_steps
SELECT s3_key, status, attempts, pages_processed, total_pages, last_error, last_updated,
    CASE WHEN s3_key NOT IN (SELECT s3_key FROM file_state) THEN 'inserted'
        WHEN touched THEN 'updated' ELSE 'unchanged' END AS change
FROM state_steps
WHERE seeded AND is_last
