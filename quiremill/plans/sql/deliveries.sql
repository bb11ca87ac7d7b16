-- uses: body_keys
SELECT DISTINCT m.*, keys, len(keys) = 0 AS malformed,
    CASE WHEN regexp_full_match(attributes.approximate_receive_count, '[0-9]{1,9}')
        THEN try_cast(attributes.approximate_receive_count AS INTEGER) ELSE 1 END AS receive_count
FROM queue_messages m JOIN body_keys b ON m.body IS NOT DISTINCT FROM b.body AND NOT is_letter
