-- uses: judged_deliveries
SELECT message_id, received_at AS dead_at, failed_keys, 'worker_processing_failed' AS reason,
    json_object('failed_keys', failed_keys, 'reason', reason)::VARCHAR AS body
FROM judged_deliveries
WHERE disposition = 'dlq'
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) = 1
