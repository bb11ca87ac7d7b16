-- uses: deliveries
SELECT message_id, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    max(receive_count) AS max_receive_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(previous) < 30000000) AS early_redeliveries,
    greatest(max(receive_count) - count(*), 0) AS unseen_deliveries,
    max(receive_count) > 3 AS over_limit
FROM (SELECT *, lag(received_at) OVER (PARTITION BY message_id ORDER BY received_at) AS previous FROM deliveries)
GROUP BY message_id
