-- uses: processing_attempts
SELECT a.start_event_id, a.s3_key, a.worker_id, count(*) AS rivals
FROM processing_attempts a JOIN processing_attempts b
    ON a.s3_key = b.s3_key AND a.worker_id <> b.worker_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
