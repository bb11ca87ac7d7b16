-- uses: json_fields
WITH entries AS (
    SELECT text AS line, max(string) FILTER (name = 's3_key') AS s3_key,
        max(try_cast(value::VARCHAR AS BIGINT)) FILTER (name = 'page' AND type IN ('BIGINT', 'UBIGINT')) AS page,
        max(try_cast(regexp_extract(string,
            '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{6})?Z$') AS TIMESTAMPTZ))
            FILTER (name = 'ts') AS ts
    FROM json_fields
    GROUP BY text
    HAVING s3_key <> '' AND page >= 1 AND ts IS NOT NULL
)
SELECT file_name, line_no, s3_key IS NOT NULL AS valid, s3_key, page, ts
FROM manifest_lines LEFT JOIN entries USING (line)
WHERE regexp_matches(line, '[^ \t\r\n]')
