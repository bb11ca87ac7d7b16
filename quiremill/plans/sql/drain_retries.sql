-- uses: judged_deliveries
SELECT message_id, CASE WHEN disposition = 'retry' THEN 4 - receive_count ELSE 1 END AS rounds,
    receive_count + rounds - 1 AS final_receive_count, CASE WHEN disposition = 'ack' THEN 'ack'
        ELSE 'dlq' END AS outcome,
    received_at + to_seconds(30 * (rounds - 1)) AS finished_at
FROM judged_deliveries
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) = 1
