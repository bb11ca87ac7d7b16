-- uses: split_text_pages
WITH RECURSIVE items AS (
    SELECT doc_id, coalesce(source, '') AS lane, n_bytes + 1360 AS size,
        row_number() OVER (PARTITION BY lane ORDER BY doc_id, page_number) AS turn
    FROM split_text_pages JOIN documents USING (doc_id)
),
packed AS (
    SELECT lane, turn, doc_id, 0::BIGINT AS chunk_no, size AS total FROM items WHERE turn = 1
    UNION ALL
    SELECT i.lane, i.turn, i.doc_id, chunk_no + (total >= 65536)::INTEGER, size + CASE WHEN total >= 65536 THEN 0
        ELSE total END
    FROM packed p JOIN items i ON i.lane = p.lane AND i.turn = p.turn + 1
)
SELECT lane, chunk_no, count(*) AS pages, count(DISTINCT doc_id) AS documents, max(total) AS total_size FROM packed
    GROUP BY ALL
