-- uses: listed_keys, merge_state_events
SELECT left(s3_key, cut) AS prefix, (length(prefix) - length(replace(prefix, '/', '')))::INTEGER AS depth,
    count(*) AS objects,
    count(*) FILTER (status = 'done') AS n_done, count(*) FILTER (status = 'failed') AS n_failed,
    count(*) FILTER (status = 'processing') AS n_processing, objects - n_done - n_failed - n_processing AS n_other,
    coalesce(sum(total_pages) FILTER (status = 'done'), 0)::BIGINT AS pages
FROM (SELECT s3_key, unnest(generate_series(0, length(s3_key))) AS cut FROM listed_keys)
    LEFT JOIN merge_state_events USING (s3_key)
WHERE cut = 0 OR ends_with(left(s3_key, cut), '/')
GROUP BY prefix
