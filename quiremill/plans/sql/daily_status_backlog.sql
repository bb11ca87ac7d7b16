-- uses: state_steps
WITH days AS (
    SELECT unnest(generate_series(min(epoch_us(event_time)) // 86400000000,
        max(epoch_us(event_time)) // 86400000000)) AS number
    FROM state_events
),
statuses AS (
    SELECT number, s3_key, arg_max_null(status, step) AS status
    FROM days LEFT JOIN state_steps ON seeded AND event_time < to_timestamp((number + 1) * 86400)
    GROUP BY ALL
)
SELECT DATE '1970-01-01' + number::INTEGER AS day, count(*) FILTER (status = 'processing') AS n_processing,
    count(*) FILTER (status = 'done') AS n_done, count(*) FILTER (status = 'failed') AS n_failed
FROM statuses
GROUP BY ALL
