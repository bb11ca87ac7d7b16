-- uses: json_texts
-- The top-level fields of each JSON object; the last of a repeated name counts.
SELECT text, name, value, json_type(value) AS type, CASE WHEN type = 'VARCHAR' THEN value ->> '$' END AS string
FROM (
    SELECT text, field.key AS name, arg_max_null(field.value, field.id) AS value
    FROM json_texts, json_each(try_cast(text AS JSON)) AS field
    WHERE regexp_matches(text, '^\s*\{')
    GROUP BY ALL
)
