SELECT doc_id, count(DISTINCT chunk_key) AS chunks, count(DISTINCT chunk_key) FILTER (status = 'done') AS chunks_done,
    count(DISTINCT chunk_key) FILTER (status IN ('enqueued', 'processing')) AS chunks_in_flight,
    count(DISTINCT page_number) AS pages, count(DISTINCT page_number) FILTER (status = 'done') AS pages_done,
    pages_done = count(DISTINCT page_number) AS ready
FROM chunk_pages LEFT JOIN chunk_registry USING (chunk_key)
GROUP BY doc_id
