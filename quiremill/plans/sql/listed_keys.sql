-- uses: read_inventory
SELECT object_key AS s3_key
FROM read_inventory
WHERE bucket = 'example-intake' AND listed_on = (SELECT max(listed_on) FROM inventory_lines)
