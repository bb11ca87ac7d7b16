-- uses: key_results
SELECT receipt_handle, pos, s3_key, receive_count, CASE WHEN receive_count >= 3 THEN 'dlq' ELSE 'retry' END AS route
FROM key_results JOIN deliveries USING (receipt_handle)
WHERE status = 'failed'
