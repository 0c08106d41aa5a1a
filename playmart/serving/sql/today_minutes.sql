SELECT listener_id,
    floor(coalesce(sum(duration_ms) FILTER (played_at::DATE = DATE '2025-01-15'), 0) / 6e4 * 100 + 0.5) / 100
        AS minutes
FROM plays
GROUP BY listener_id
