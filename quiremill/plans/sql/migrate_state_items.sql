-- uses: typed_state
SELECT *, last_updated IS NOT NULL
    AND coalesce(status IN ('processing', 'failed') OR (status = 'done' AND total_pages IS NOT NULL), false) AS valid
FROM typed_state
