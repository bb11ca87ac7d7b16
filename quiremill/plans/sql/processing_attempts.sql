WITH numbered AS (
    SELECT *, count(*) FILTER (kind = 'start') OVER (PARTITION BY s3_key, worker_id ORDER BY event_time,
        event_id) AS attempt
    FROM (SELECT DISTINCT * FROM state_events WHERE kind IN ('start', 'page', 'done', 'fail'))
),
members AS (
    FROM numbered
    WHERE attempt > 0
    QUALIFY count(*) FILTER (kind IN ('done', 'fail')) OVER (
        PARTITION BY s3_key, worker_id, attempt ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING
    ) = 0
)
SELECT max(event_id) FILTER (kind = 'start') AS start_event_id, s3_key, worker_id,
    min(event_time) AS started_at, max(event_time) AS ended_at,
    coalesce(max(kind) FILTER (kind IN ('done', 'fail')), 'open') AS outcome,
    coalesce(sum(coalesce(n, 1)) FILTER (kind = 'page'), 0)::BIGINT AS pages,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds
FROM members
GROUP BY s3_key, worker_id, attempt
