-- uses: key_results
SELECT receipt_handle, message_id, received_at, receive_count, malformed,
    count(*) FILTER (status = 'success') AS n_ok, count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'failed') AS n_failed, coalesce(sum(pages), 0) AS pages,
    coalesce(list(s3_key ORDER BY pos) FILTER (status = 'failed'), []) AS failed_keys,
    CASE WHEN NOT malformed AND n_failed = 0 THEN 'ack' WHEN receive_count >= 3 THEN 'dlq'
        ELSE 'retry' END AS disposition
FROM deliveries LEFT JOIN key_results USING (receipt_handle)
GROUP BY receipt_handle, message_id, received_at, receive_count, malformed
