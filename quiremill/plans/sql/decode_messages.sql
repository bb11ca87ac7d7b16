-- uses: deliveries
SELECT receipt_handle, message_id, keys, malformed, receive_count FROM deliveries
