SELECT *, date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds,
    if(gap_seconds > 21600, 'error', 'warn') AS status
FROM (
    SELECT listener_id, collected_at AS gap_start,
        lead(collected_at) OVER (PARTITION BY listener_id ORDER BY collected_at) AS gap_end
    FROM snapshots
)
WHERE gap_seconds > 10800
