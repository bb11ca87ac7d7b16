-- uses: json_fields
SELECT DISTINCT message_id, string AS chunk_key, sent_at
FROM chunk_messages JOIN json_fields ON text = body
WHERE name = 's3_key' AND string IS NOT NULL
