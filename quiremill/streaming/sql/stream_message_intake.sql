-- uses: deliveries
SELECT receipt_handle, message_id, body, receive_count,
    make_timestamptz(try_cast(regexp_extract(attributes.sent_timestamp, '^[0-9]{1,13}$') AS BIGINT) * 1000) AS sent_at,
    attributes.sender_id AS sender_id, received_at
FROM deliveries
