-- uses: write_text_pages
SELECT *, length(text) AS n_chars
FROM (
    SELECT s3_key, string_agg(coalesce(text, ''), chr(12) ORDER BY page_num) AS text, count(*) AS pages,
        max(page_num) + 1 - count(*) AS missing_pages
    FROM write_text_pages
    GROUP BY s3_key
)
