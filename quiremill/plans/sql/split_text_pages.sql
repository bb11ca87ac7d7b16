SELECT doc_id, page_number, substr(text, page_number * 1800 + 1, 1800) AS page_text, strlen(page_text) AS n_bytes
FROM (SELECT doc_id, text, unnest(range((length(text) + 1799) // 1800)) AS page_number FROM documents)
