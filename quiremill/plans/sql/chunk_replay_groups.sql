WITH RECURSIVE holdings AS (SELECT DISTINCT chunk_key, doc_id FROM chunk_pages),
reach AS (
    SELECT chunk_key, chunk_key AS other FROM holdings
    UNION
    SELECT r.chunk_key, b.chunk_key FROM reach r JOIN holdings a ON a.chunk_key = r.other JOIN holdings b
        ON b.doc_id = a.doc_id
),
members AS (SELECT chunk_key, min(other) AS group_key FROM reach GROUP BY chunk_key),
sizes AS (
    SELECT group_key, count(DISTINCT chunk_key) AS group_chunks, count(DISTINCT doc_id) AS group_documents
    FROM members JOIN holdings USING (chunk_key)
    GROUP BY group_key
)
FROM members JOIN sizes USING (group_key)
