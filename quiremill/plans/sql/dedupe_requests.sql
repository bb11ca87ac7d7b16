-- uses: explode_keys
SELECT s3_key, receipt_handle, pos, received_at,
    count(*) OVER (PARTITION BY s3_key) AS occurrences,
    count(DISTINCT message_id) OVER (PARTITION BY s3_key) AS messages
FROM explode_keys
QUALIFY row_number() OVER (PARTITION BY s3_key ORDER BY received_at, message_id, receipt_handle, pos) = 1
