-- uses: deliveries
SELECT receipt_handle, unnest(range(len(keys)))::INTEGER AS pos, unnest(keys) AS s3_key, message_id, received_at
FROM deliveries
