SELECT to_timestamp(epoch_us(event_time) // 300000000 * 300) AS window_start,
    count(*) FILTER (kind = 'start') AS starts,
    coalesce(sum(coalesce(n, 1)) FILTER (kind = 'page'), 0)::BIGINT AS pages,
    count(*) FILTER (kind = 'done') AS files_processed,
    count(*) FILTER (kind = 'fail') AS failures, failures / nullif(failures + files_processed, 0) AS error_rate
FROM (SELECT DISTINCT * FROM state_events)
GROUP BY window_start
