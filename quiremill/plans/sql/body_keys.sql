-- uses: json_fields
-- The keys that a body names. In a dead letter (is_letter), failed_keys comes before the other fields.
WITH filled AS (
    SELECT *, list_position(['failed_keys', 's3_keys', 's3_key', 'key', 's3Uri', 's3_uri'], name) AS precedence
    FROM json_fields
    WHERE precedence IS NOT NULL
      AND value::VARCHAR NOT IN ('null', 'false', '""', '[]', '{}')
      AND try_cast(value::VARCHAR AS DOUBLE) IS DISTINCT FROM 0
),
bodies AS (
    SELECT body, false AS is_letter FROM queue_messages UNION SELECT body, true FROM dead_letters
)
SELECT body, is_letter, CASE
    WHEN body NOT IN (FROM json_texts) AND regexp_matches(body, '[^ \t\r\n]') THEN [body]
    WHEN type = 'VARCHAR' THEN [string]
    WHEN type = 'ARRAY' AND list_distinct(json_type(value, '$[*]')) = ['VARCHAR'] THEN value ->> '$[*]'
    ELSE []::VARCHAR[] END AS keys
FROM bodies LEFT JOIN filled ON text = body AND (is_letter OR precedence > 1)
QUALIFY row_number() OVER (PARTITION BY body, is_letter ORDER BY precedence) = 1
