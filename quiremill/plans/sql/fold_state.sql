-- uses: state_steps
SELECT s3_key, status, attempts, pages_processed, total_pages, last_error, last_updated
FROM state_steps
WHERE NOT seeded AND is_last AND step > 0
