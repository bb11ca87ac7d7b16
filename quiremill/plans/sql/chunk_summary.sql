SELECT chunk_key, count(*) AS pages, count(DISTINCT doc_id) AS documents,
    sum(octet_length(page_bytes))::BIGINT AS payload_bytes,
    payload_bytes + 1360 * count(*) AS estimated_size, estimated_size / 134217728 AS fill,
    max(written_at) AS written_at,
    coalesce(status IN ('enqueued', 'processing'), false) AS in_flight
FROM chunk_pages LEFT JOIN chunk_registry USING (chunk_key)
GROUP BY chunk_key, status
