-- uses: merge_state_events
SELECT s3_key, last_updated, (epoch_us(now) - epoch_us(last_updated)) / 1e6 AS idle_seconds,
    coalesce(attempts, 0) AS attempts,
    CASE WHEN attempts >= 3 THEN 'dead_letter' ELSE 'requeue' END AS action
FROM (SELECT *, (SELECT max(event_time) FROM state_events) AS now FROM merge_state_events)
WHERE status = 'processing' AND (last_updated IS NULL OR idle_seconds > 60)
