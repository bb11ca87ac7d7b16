SELECT DISTINCT file_key, size_bytes, last_modified, file_key IN (SELECT chunk_key FROM chunk_registry) AS registered
FROM chunk_files
WHERE starts_with(file_key, 'page-chunks/') AND NOT ends_with(file_key, '/')
    AND last_modified < TIMESTAMPTZ '2025-03-09 00:00:00+00'
    AND file_key NOT IN (SELECT chunk_key FROM chunk_pages)
    AND file_key NOT IN (SELECT chunk_key FROM chunk_registry WHERE status IN ('enqueued', 'processing'))
