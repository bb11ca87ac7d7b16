SELECT chunk_key, count(*) AS rows_before, count(*) FILTER (f.status = 'failed') AS leftovers,
    CASE WHEN leftovers = 0 THEN 'untouched' WHEN r.status IN ('enqueued', 'processing') THEN 'deferred'
        WHEN leftovers = rows_before THEN 'removed' ELSE 'rewritten' END AS action,
    CASE WHEN action = 'deferred' THEN rows_before ELSE rows_before - leftovers END AS rows_after
FROM chunk_pages LEFT JOIN file_state f ON s3_key = doc_id LEFT JOIN chunk_registry r USING (chunk_key)
GROUP BY chunk_key, r.status
