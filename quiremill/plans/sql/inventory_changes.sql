-- uses: read_inventory
WITH listings AS (
    SELECT listed_on, lag(listed_on) OVER (ORDER BY listed_on) AS previous
    FROM (SELECT DISTINCT listed_on FROM inventory_lines)
    QUALIFY previous IS NOT NULL
),
later AS (SELECT listed_on, bucket, object_key FROM listings JOIN read_inventory USING (listed_on)),
earlier AS (SELECT l.listed_on, bucket, object_key FROM listings l JOIN read_inventory i ON i.listed_on = previous)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
