-- uses: processing_attempts
WITH stretches AS (
    SELECT *, epoch_us(lead(instant) OVER (PARTITION BY worker_id ORDER BY instant)) - epoch_us(instant) AS micros
    FROM (SELECT DISTINCT worker_id, unnest([started_at, ended_at]) AS instant FROM processing_attempts)
),
loads AS (
    SELECT s.worker_id, instant, micros, count(start_event_id) AS running
    FROM stretches s LEFT JOIN processing_attempts a ON a.worker_id = s.worker_id AND started_at <= instant
        AND instant < ended_at
    GROUP BY ALL
)
SELECT worker_id, (SELECT count(*) FROM processing_attempts a WHERE a.worker_id = loads.worker_id) AS attempts,
    max(running) AS peak, coalesce(sum(micros) FILTER (running > 0), 0) / 1e6 AS busy_seconds,
    coalesce(sum(micros) FILTER (running > 6), 0) / 1e6 AS overloaded_seconds
FROM loads
GROUP BY worker_id
