-- uses: latest_copies
SELECT doc_id, page_number, chunk_key, row_no, s3_source, md5(page_bytes) AS payload_md5, copies FROM latest_copies
