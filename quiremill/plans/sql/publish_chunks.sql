-- uses: chunk_announcements
SELECT chunk_key, ts, json_object('s3_key', chunk_key)::VARCHAR AS body
FROM chunk_registry SEMI JOIN chunk_pages USING (chunk_key) ANTI JOIN chunk_announcements USING (chunk_key)
WHERE status = 'enqueued'
