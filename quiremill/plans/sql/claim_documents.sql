-- uses: explode_keys
WITH claims AS (
    SELECT s3_key, replace(strftime(make_timestamp(epoch_us(max(received_at))), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000',
        '') AS since
    FROM explode_keys
    WHERE s3_key NOT IN (SELECT s3_key FROM file_state WHERE status = 'done')
    GROUP BY s3_key
)
SELECT *, false AS claimed FROM file_state ANTI JOIN claims USING (s3_key)
UNION ALL
SELECT s3_key, 'processing', coalesce(attempts, 0), coalesce(pages_processed, 0), total_pages, last_error, since, true
FROM claims LEFT JOIN file_state USING (s3_key)
