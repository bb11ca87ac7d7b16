-- uses: explode_keys, state_steps
SELECT receipt_handle, k.s3_key, received_at, arg_max_null(status, step) AS status_then,
    coalesce(status_then IN ('done', 'processing'), false) AS needless
FROM explode_keys k LEFT JOIN state_steps s ON s.s3_key = k.s3_key AND seeded AND event_time < received_at
GROUP BY receipt_handle, k.s3_key, received_at
