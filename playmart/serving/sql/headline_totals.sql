-- uses: led_plays
SELECT listener_id, coalesce(sum(duration_ms), 0) / 6e4 AS total_minutes,
    floor(total_minutes + 0.5)::BIGINT AS display_minutes,
    count(*) AS total_songs, count(DISTINCT lead_artist) AS total_artists
FROM led_plays
GROUP BY listener_id
