-- uses: processing_attempts
SELECT make_timestamp(epoch_us(ended_at))::DATE AS day, upper_bound,
    count(*) FILTER (seconds <= upper_bound::DOUBLE) AS attempts,
    coalesce(sum(seconds) FILTER (seconds <= upper_bound::DOUBLE), 0) AS total_seconds
FROM (SELECT *, unnest(['0.5', '1', '2.5', '5', '10', '30', '60', '+Inf']) AS upper_bound FROM processing_attempts)
WHERE outcome = 'done'
GROUP BY ALL
