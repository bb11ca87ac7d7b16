SELECT s3_key, page_num, text
FROM page_texts
WHERE page_num >= 0
QUALIFY row_number() OVER (PARTITION BY s3_key, page_num ORDER BY extracted_at DESC, text DESC NULLS LAST) = 1
