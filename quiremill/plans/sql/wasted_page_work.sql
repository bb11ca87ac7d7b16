-- uses: processing_attempts
SELECT regexp_extract(s3_key, '^([^/]*)/', 1) AS folder,
    coalesce(sum(pages) FILTER (outcome = 'done' AND turn = 1), 0)::BIGINT AS useful_pages,
    coalesce(sum(pages) FILTER (outcome = 'done' AND turn > 1), 0)::BIGINT AS repeated_pages,
    coalesce(sum(pages) FILTER (outcome = 'fail'), 0)::BIGINT AS failed_pages,
    coalesce(sum(pages) FILTER (outcome = 'open'), 0)::BIGINT AS abandoned_pages,
    (repeated_pages + failed_pages + abandoned_pages) / nullif(sum(pages), 0) AS wasted_share
FROM (SELECT *, row_number() OVER (PARTITION BY s3_key, outcome ORDER BY ended_at, start_event_id) AS turn
    FROM processing_attempts)
GROUP BY folder
