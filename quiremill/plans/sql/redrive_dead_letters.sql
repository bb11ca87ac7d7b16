-- uses: body_keys
SELECT s3_key, count(DISTINCT message_id) AS letters, max(dead_at) AS last_dead_at,
    CASE WHEN s3_key IN (SELECT s3_key FROM file_state WHERE status = 'done') THEN 'drop'
        WHEN s3_key IN (SELECT s3_key FROM pdf_objects) THEN 'resend' ELSE 'park' END AS action
FROM (
    SELECT message_id, dead_at, unnest(keys) AS s3_key
    FROM dead_letters JOIN body_keys USING (body)
    WHERE source_queue = 'documents' AND is_letter
)
GROUP BY s3_key
