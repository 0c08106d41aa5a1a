-- uses: windowed_plays
SELECT listener_id, window_key, window_label, count(*) AS play_count,
    count(DISTINCT track_id) AS distinct_track_count,
    count(DISTINCT lead_artist) AS distinct_artist_count,
    sum(duration_ms) / 6e4 AS total_minutes,
    sum(duration_ms) / 36e5 AS total_hours,
    sum(duration_ms) / 864e5 AS total_days,
    min(played_at) AS first_played_at, max(played_at) AS last_played_at
FROM windowed_plays
WHERE inside
GROUP BY ALL
