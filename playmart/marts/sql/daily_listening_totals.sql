SELECT listener_id, played_at::DATE AS play_date, count(*) AS play_count,
    count(DISTINCT track_id) AS distinct_track_count,
    sum(duration_ms) / 6e4 AS total_minutes,
    sum(duration_ms) / 36e5 AS total_hours,
    sum(duration_ms) / 864e5 AS total_days,
    sum(duration_ms)::BIGINT AS total_duration_ms
FROM plays
GROUP BY ALL
