-- uses: listed_keys
WITH RECURSIVE items AS (
    SELECT s3_key, regexp_extract(s3_key, '^([^/]*)/', 1) AS lane, strlen(to_json(s3_key)::VARCHAR) AS bytes,
        row_number() OVER (PARTITION BY lane ORDER BY s3_key) AS turn
    FROM listed_keys
    WHERE s3_key NOT IN (SELECT s3_key FROM file_state WHERE status = 'done') AND 14 + bytes <= 256000
),
filled AS (
    SELECT lane, turn, s3_key, 0::BIGINT AS message_no, 1 AS n, 14 + bytes AS size FROM items WHERE turn = 1
    UNION ALL
    SELECT i.lane, i.turn, i.s3_key, unnest(CASE WHEN n < 10000 AND size + 1 + bytes <= 256000
        THEN (message_no, n + 1, size + 1 + bytes) ELSE (message_no + 1, 1, 14 + bytes) END)
    FROM filled f JOIN items i ON i.lane = f.lane AND i.turn = f.turn + 1
)
SELECT lane, message_no, count(*) AS n_keys, min(s3_key) AS first_key, max(s3_key) AS last_key, max(size) AS body_bytes
FROM filled
GROUP BY ALL
