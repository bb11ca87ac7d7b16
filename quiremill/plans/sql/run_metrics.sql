-- uses: processing_attempts
WITH facts AS (
    SELECT DISTINCT receipt_handle, received_at AS instant FROM queue_messages
    UNION ALL BY NAME SELECT DISTINCT event_id, event_time AS instant, kind, error FROM state_events
    UNION ALL BY NAME SELECT ended_at AS instant, seconds FROM processing_attempts WHERE outcome = 'done'
)
SELECT to_timestamp(epoch_us(instant) // 3600000000 * 3600) AS hour_start, count(receipt_handle) AS messages_consumed,
    count(*) FILTER (kind = 'done') AS files_processed, count(*) FILTER (kind = 'fail') AS failures,
    count(*) FILTER (kind = 'fail' AND starts_with(error, 'upload failed')) AS upload_failures,
    coalesce(sum(seconds), 0) AS processing_seconds,
    (sum(files_processed) OVER (ORDER BY hour_start))::BIGINT AS files_processed_total
FROM facts
GROUP BY hour_start
