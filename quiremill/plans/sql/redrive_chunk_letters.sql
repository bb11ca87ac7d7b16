-- uses: json_fields
SELECT string AS chunk_key, count(DISTINCT message_id) AS letters, status,
    CASE WHEN status = 'done' THEN 'drop' WHEN string NOT IN (SELECT chunk_key FROM chunk_pages) THEN 'park'
        WHEN status IN ('enqueued', 'processing') THEN 'wait' ELSE 'resend' END AS action
FROM dead_letters JOIN json_fields ON text = body LEFT JOIN chunk_registry ON chunk_key = string
WHERE source_queue = 'chunks' AND name = 's3_key' AND string <> ''
GROUP BY string, status
