SELECT regexp_replace(
        regexp_replace(split_part(left(coalesce(error, ''), 1024), chr(10), 1), '(?s)''.*''', '''?'''), '[0-9]+', '#',
        'g'
    ) AS cause,
    count(*) AS failures, count(DISTINCT s3_key) AS documents, min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    count(*) / sum(count(*)) OVER () AS share
FROM (SELECT DISTINCT * FROM state_events WHERE kind = 'fail')
GROUP BY cause
