SELECT *, count(*) OVER (PARTITION BY doc_id, page_number) AS copies
FROM chunk_pages
QUALIFY row_number() OVER (PARTITION BY doc_id, page_number ORDER BY written_at DESC, chunk_key DESC, row_no DESC) = 1
