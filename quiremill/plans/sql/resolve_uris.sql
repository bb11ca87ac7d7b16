-- uses: json_fields
WITH uris AS (
    SELECT receipt_handle, arg_min(string, name = 's3_uri') AS uri
    FROM queue_messages JOIN json_fields ON text = body
    WHERE name IN ('s3Uri', 's3_uri') AND string <> ''
    GROUP BY ALL
),
parts AS (
    SELECT *, unnest(regexp_extract(uri, '(?s)^(?:s3://)?([^/]*)/?(.*)', ['bucket', 'object_key'])) FROM uris
)
SELECT *, 's3://' || bucket || '/' || object_key AS source_uri,
    bucket = 'example-intake' AND object_key IN (SELECT s3_key FROM pdf_objects) AS found
FROM parts
