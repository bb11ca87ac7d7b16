-- uses: deliveries, merge_state_events
WITH members AS (
    SELECT value ->> '$' AS job_id, message_id, unnest(keys) AS s3_key
    FROM deliveries JOIN json_fields ON text = body
    WHERE name = 'job_id' AND (string <> '' OR regexp_full_match(value::VARCHAR, '-?[0-9]+'))
)
SELECT job_id, (SELECT count(DISTINCT message_id) FROM members m WHERE m.job_id = d.job_id) AS messages,
    count(*) AS documents, count(*) FILTER (status = 'done') AS n_done, count(*) FILTER (status = 'failed') AS n_failed,
    documents - n_done - n_failed AS n_pending, coalesce(sum(total_pages) FILTER (status = 'done'), 0)::BIGINT AS pages
FROM (SELECT DISTINCT job_id, s3_key FROM members) d LEFT JOIN merge_state_events USING (s3_key)
GROUP BY job_id
