-- uses: judged_deliveries
SELECT message_id, receipt_handle, received_at + INTERVAL 30 SECONDS AS next_visible_at,
    receive_count + 1 AS next_receive_count, failed_keys
FROM judged_deliveries
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at DESC, receipt_handle DESC) = 1
    AND disposition = 'retry'
