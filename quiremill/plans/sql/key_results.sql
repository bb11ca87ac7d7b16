-- uses: explode_keys
WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY s3_key ORDER BY received_at, message_id, receipt_handle, pos) AS turn
    FROM explode_keys
),
explained AS (
    SELECT receipt_handle, pos, s3_key, pages,
        CASE WHEN status = 'done' THEN 'already_done' WHEN verdict IS NULL THEN 'missing'
        WHEN verdict <> 'ok' THEN verdict WHEN turn > 1 THEN 'already_done' END AS reason
    FROM requests LEFT JOIN file_state USING (s3_key) LEFT JOIN pdf_verdicts USING (s3_key)
)
SELECT receipt_handle, pos, s3_key,
    CASE WHEN reason IS NULL THEN 'success' WHEN reason = 'already_done' THEN 'skipped' ELSE 'failed' END AS status,
    reason, CASE WHEN reason IS NULL THEN pages END AS pages
FROM explained
