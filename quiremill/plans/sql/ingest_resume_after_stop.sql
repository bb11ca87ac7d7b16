-- uses: key_results
SELECT s3_key, 'done' AS status, pages AS total_pages, pages AS stored_rows, pages AS distinct_pages,
    pages AS announced_rows
FROM key_results
WHERE key_results.status = 'success'
