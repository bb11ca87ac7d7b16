WITH changes AS (
    SELECT c.*, r.status AS stored, coalesce(epoch_us(changed_at) < ts::HUGEINT * 1000000, false) AS outdated
    FROM (SELECT DISTINCT * FROM chunk_status_changes) c JOIN chunk_registry r USING (chunk_key)
    WHERE c.status IN ('processing', 'done', 'failed')
),
applied AS (
    SELECT * FROM changes
    WHERE NOT outdated
    QUALIFY status <> 'processing' OR 'done' IS DISTINCT FROM coalesce(
        last_value(nullif(status, 'processing') IGNORE NULLS) OVER (PARTITION BY chunk_key ORDER BY changed_at, change_id),
        stored
    )
),
latest AS (SELECT DISTINCT ON (chunk_key) * FROM applied ORDER BY changed_at DESC, change_id DESC)
SELECT chunk_key, coalesce(l.status, r.status) AS status, ts, r.status AS previous_status, changed_at,
    (SELECT count(*) FROM changes c WHERE c.chunk_key = r.chunk_key AND c.outdated) AS outdated
FROM chunk_registry r LEFT JOIN latest l USING (chunk_key)
