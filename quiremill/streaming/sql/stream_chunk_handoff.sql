-- uses: chunk_announcements
SELECT chunk_key, min(written_at) AS written_at, min(sent_at) AS announced_at,
    (epoch_us(min(sent_at)) - epoch_us(min(written_at))) / 1e6 AS lag_seconds,
    coalesce(lag_seconds > 60, true) AS overdue
FROM chunk_pages LEFT JOIN chunk_announcements USING (chunk_key)
GROUP BY chunk_key
