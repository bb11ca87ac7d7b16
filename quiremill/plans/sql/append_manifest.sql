-- uses: read_manifest
WITH listed AS (SELECT s3_key, page, count(*) AS entries, min(ts) AS first_ts FROM read_manifest WHERE valid
    GROUP BY ALL)
FROM listed
UNION ALL
SELECT doc_id, page_number + 1, 1, min(written_at)
FROM chunk_pages ANTI JOIN listed ON s3_key = doc_id AND page = page_number + 1
WHERE page_number >= 0
GROUP BY doc_id, page_number
