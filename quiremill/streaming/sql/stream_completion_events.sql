SELECT s3_key, 'example-processed' AS bucket,
    'text/' || regexp_replace(string_split(s3_key, '/')[-1], '\.[pP][dD][fF]$', '') || '.txt' AS text_key,
    'processed' AS status, total_pages AS pages
FROM file_state f JOIN page_texts USING (s3_key)
WHERE f.status = 'done' AND text IS NOT NULL AND page_num >= 0 AND page_num < total_pages
GROUP BY s3_key, total_pages
HAVING count(DISTINCT page_num) = total_pages
