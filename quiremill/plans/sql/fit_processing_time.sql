-- uses: processing_attempts
WITH lines AS (
    SELECT worker_id,
        CASE WHEN count(DISTINCT pages) > 1 THEN regr_intercept(seconds, pages) END AS base_seconds,
        CASE WHEN count(DISTINCT pages) > 1 THEN regr_slope(seconds, pages) END AS seconds_per_page
    FROM processing_attempts WHERE outcome = 'done' GROUP BY worker_id
),
fits AS (
    SELECT worker_id, count(*) AS attempts, base_seconds, seconds_per_page,
        sqrt(avg((seconds - base_seconds - seconds_per_page * pages) ** 2)) AS rmse
    FROM processing_attempts JOIN lines USING (worker_id) WHERE outcome = 'done' GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN rmse < 0.00001 THEN 0 ELSE rmse END AS rmse) FROM fits
