-- uses: judged_deliveries
SELECT receipt_handle, message_id, n_ok, n_skipped, CASE WHEN receive_count < 3 THEN n_failed ELSE 0 END AS n_retry,
    n_failed - n_retry AS n_dlq, disposition
FROM judged_deliveries
