WITH firsts AS (
    FROM queue_messages QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, receipt_handle) = 1
),
sorted AS (
    SELECT make_timestamp(epoch_us(received_at))::DATE AS day, coalesce(attributes.sender_id, '') AS sender_id,
        list_sort(list(greatest(epoch_us(received_at) // 1000 - try_cast(attributes.sent_timestamp AS BIGINT),
            0))) AS waits
    FROM firsts
    WHERE regexp_full_match(attributes.sent_timestamp, '[0-9]{1,13}')
    GROUP BY ALL
)
SELECT day, sender_id, len(waits) AS messages, waits[(len(waits) * 50 + 99) // 100] AS p50_ms,
    waits[(len(waits) * 95 + 99) // 100] AS p95_ms, waits[-1] AS max_ms
FROM sorted
