WITH records AS (
    SELECT listed_on, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS record FROM inventory_lines
),
split AS (
    SELECT listed_on, list_transform(
        [regexp_extract(record, shape, 1), regexp_extract(record, shape, 2)],
        lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS fields
    FROM (SELECT *, '^("(?:[^"]|"")*"|[^",\r]*),("(?:[^"]|"")*"|[^",\r]*)$' AS shape FROM records)
    WHERE record <> 'bucket,key'
)
SELECT listed_on, regexp_replace(fields[1], '^s3://', '') AS bucket, fields[2] AS object_key, count(*) AS copies
FROM split
WHERE fields[1] <> '' AND fields[2] <> ''
GROUP BY ALL
