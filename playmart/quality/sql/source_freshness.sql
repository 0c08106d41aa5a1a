SELECT listener_id, max(collected_at) AS last_collected_at,
    date_diff('microsecond', last_collected_at, TIMESTAMP '2025-03-05 18:00:00') / 1e6 AS age_seconds,
    CASE WHEN age_seconds > 21600 THEN 'error' WHEN age_seconds > 10800 THEN 'warn' ELSE 'pass' END AS status
FROM snapshots
GROUP BY listener_id
