SELECT *, false AS inserted, coalesce(status IN ('enqueued', 'processing'), false) AS was_in_flight FROM chunk_registry
UNION ALL
SELECT chunk_key, 'enqueued', epoch_us(max(written_at)) // 1000000, true, false
FROM chunk_pages ANTI JOIN chunk_registry USING (chunk_key)
GROUP BY chunk_key
