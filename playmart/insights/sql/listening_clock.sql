SELECT listener_id, isodow(played_at)::INT AS weekday, hour(played_at)::INT AS hour_of_day,
    count(*) AS play_count, sum(duration_ms) / 6e4 AS total_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS play_share
FROM plays
WHERE played_at IS NOT NULL
GROUP BY listener_id, weekday, hour_of_day
