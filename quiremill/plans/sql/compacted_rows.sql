-- The store after compaction, but for the names of the new chunks.
WITH merged AS (
    SELECT chunk_key FROM chunk_pages JOIN chunk_registry USING (chunk_key)
    WHERE status = 'done' GROUP BY chunk_key HAVING sum(octet_length(page_bytes) + 1360) < 134217728
)
SELECT chunk_key AS old_chunk_key, row_no AS old_row_no, doc_id, page_number, md5(page_bytes) AS payload_md5, moved
FROM (SELECT *, chunk_key IN (FROM merged) AS moved FROM chunk_pages)
QUALIFY NOT moved
    OR row_number() OVER (PARTITION BY moved, doc_id, page_number ORDER BY written_at DESC, chunk_key DESC,
        row_no DESC) = 1
