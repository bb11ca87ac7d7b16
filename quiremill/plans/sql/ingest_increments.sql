-- uses: judged_deliveries
SELECT date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS period_start, count(*) AS deliveries,
    count(*) FILTER (malformed) AS malformed, sum(n_ok)::BIGINT AS succeeded, sum(n_skipped)::BIGINT AS skipped,
    sum(n_failed)::BIGINT AS failed, sum(pages)::BIGINT AS pages
FROM judged_deliveries
GROUP BY period_start
