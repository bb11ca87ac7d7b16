-- uses: read_manifest
SELECT coalesce(s3_key, doc_id) AS s3_key, count(page) AS listed_pages, count(page_number) AS stored_pages,
    count(*) FILTER (page IS NULL) AS unlisted, count(*) FILTER (page_number IS NULL) AS unstored
FROM (SELECT DISTINCT s3_key, page FROM read_manifest WHERE valid)
FULL JOIN (SELECT DISTINCT doc_id, page_number FROM chunk_pages) ON s3_key = doc_id AND page = page_number + 1
GROUP BY 1
