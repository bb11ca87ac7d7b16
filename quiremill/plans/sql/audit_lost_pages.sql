WITH documents AS (
    SELECT s3_key, total_pages, range(total_pages) AS expected, list_distinct(list(page_number)) AS stored
    FROM file_state LEFT JOIN chunk_pages ON doc_id = s3_key
    WHERE status = 'done' AND total_pages IS NOT NULL
    GROUP BY s3_key, total_pages
)
SELECT s3_key, total_pages, len(expected) - len(absent) AS stored_pages, len(absent) AS missing_pages,
    len(stored) - stored_pages AS extra_pages, absent[1] AS first_missing
FROM (SELECT *, list_filter(expected, lambda number: NOT list_contains(stored, number)) AS absent FROM documents)
WHERE missing_pages > 0 OR extra_pages > 0
