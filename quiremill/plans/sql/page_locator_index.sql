-- uses: latest_copies
SELECT doc_id, min(page_number) AS first_page, max(page_number) AS last_page, chunk_key,
    sum(octet_length(page_bytes))::BIGINT AS payload_bytes
FROM (SELECT *, page_number - row_number() OVER (PARTITION BY doc_id, chunk_key ORDER BY page_number) AS run
    FROM latest_copies)
GROUP BY doc_id, chunk_key, run
