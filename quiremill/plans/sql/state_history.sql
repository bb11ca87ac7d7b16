-- uses: state_steps
SELECT s3_key, row_number() OVER in_turn AS version, status, event_time AS valid_from,
    lead(event_time) OVER in_turn AS valid_to
FROM (
    FROM state_steps WHERE NOT seeded QUALIFY status IS DISTINCT
        FROM lag(status) OVER (PARTITION BY s3_key ORDER BY step)
)
WINDOW in_turn AS (PARTITION BY s3_key ORDER BY step)
