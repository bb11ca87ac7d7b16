SELECT event_id, s3_key, worker_id, event_time + INTERVAL 60 SECONDS AS deadline
FROM (SELECT DISTINCT * FROM state_events WHERE kind IN ('start', 'page', 'done', 'fail'))
QUALIFY kind IN ('start', 'page') AND deadline < coalesce(
    lead(event_time) OVER (PARTITION BY s3_key, worker_id ORDER BY event_time, event_id),
    (SELECT max(event_time) FROM state_events)
)
