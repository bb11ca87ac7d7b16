WITH RECURSIVE items AS (
    SELECT chunk_key, row_no, regexp_extract(doc_id, '^([^/]*)/', 1) AS lane,
        octet_length(page_bytes) + 1360 AS page_size,
        row_number() OVER (PARTITION BY lane ORDER BY doc_id, page_number, chunk_key, row_no) AS turn
    FROM chunk_pages
),
packed AS (
    SELECT *, 0::BIGINT AS chunk_no, page_size AS running_size FROM items WHERE turn = 1
    UNION ALL
    SELECT i.*, chunk_no + (running_size >= 65536)::INTEGER, i.page_size + CASE WHEN running_size >= 65536 THEN 0
        ELSE running_size END
    FROM packed p JOIN items i ON i.lane = p.lane AND i.turn = p.turn + 1
)
SELECT * EXCLUDE (turn) FROM packed
