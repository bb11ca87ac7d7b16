-- uses: chunk_announcements
WITH chunks AS (
    SELECT chunk_key, chunk_key IN (SELECT chunk_key FROM chunk_pages) AS has_file,
        chunk_key IN (SELECT chunk_key FROM chunk_registry) AS registered,
        (SELECT count(*) FROM chunk_announcements a WHERE a.chunk_key = k.chunk_key
            AND a.chunk_key <> '') AS announcements
    FROM (
        SELECT chunk_key FROM chunk_pages
        UNION SELECT chunk_key FROM chunk_registry
        UNION SELECT chunk_key FROM chunk_announcements WHERE chunk_key <> ''
    ) k
)
SELECT *, CASE WHEN NOT has_file THEN 'no_file' WHEN NOT registered THEN 'unregistered'
    WHEN announcements = 0 THEN 'unannounced' WHEN announcements > 1 THEN 'announced_again' ELSE 'ok' END AS finding
FROM chunks
