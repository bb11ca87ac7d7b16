-- uses: typed_state
-- Each document's state after each of its updates, applied one by one: from its stored row (seeded) and from nothing.
WITH RECURSIVE updates AS (
    SELECT *, row_number() OVER (PARTITION BY s3_key ORDER BY event_time, event_id) AS step
    FROM (SELECT DISTINCT * FROM state_events WHERE kind IN ('start', 'page', 'done', 'fail'))
),
steps AS (
    SELECT seeded, k.s3_key, 0::BIGINT AS step, '-infinity'::TIMESTAMPTZ AS event_time, false AS touched,
        status, attempts, pages_processed, total_pages, last_error, last_updated
    FROM (SELECT s3_key, unnest([true, false]) AS seeded
        FROM (SELECT s3_key FROM updates UNION SELECT s3_key FROM file_state)) k
    LEFT JOIN typed_state f ON f.s3_key = k.s3_key AND seeded
    UNION ALL
    SELECT seeded, s.s3_key, u.step, u.event_time,
        touched OR kind <> 'start' OR status IS DISTINCT FROM 'done',
        CASE WHEN kind = 'done' THEN 'done' WHEN kind = 'fail' THEN 'failed'
            WHEN kind = 'start' AND status IS DISTINCT FROM 'done' THEN 'processing' ELSE status END,
        CASE WHEN kind = 'fail' THEN coalesce(attempts, 0) + 1
            WHEN kind = 'start' AND status IS DISTINCT FROM 'done' THEN coalesce(attempts, 0) ELSE attempts END,
        CASE WHEN kind = 'page' THEN coalesce(pages_processed, 0) + coalesce(n, 1)
            WHEN kind = 'start' AND status IS DISTINCT FROM 'done' THEN coalesce(pages_processed, 0)
                ELSE pages_processed END,
        CASE WHEN kind = 'done' THEN u.total_pages ELSE s.total_pages END,
        CASE WHEN kind = 'fail' THEN left(coalesce(error, ''), 1024) ELSE last_error END,
        CASE WHEN kind = 'start' AND status = 'done' THEN last_updated ELSE u.event_time END
    FROM steps s JOIN updates u ON u.s3_key = s.s3_key AND u.step = s.step + 1
)
SELECT *, step = max(step) OVER (PARTITION BY s3_key) AS is_last FROM steps
