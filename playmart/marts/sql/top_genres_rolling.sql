-- uses: windowed_plays
SELECT listener_id, window_key, window_label, genres[1] AS genre, count(*) AS play_count,
    sum(duration_ms) / 6e4 AS total_minutes,
    sum(duration_ms) / 36e5 AS total_hours,
    sum(duration_ms) / 864e5 AS total_days,
    max(played_at) AS last_played_at,
    row_number() OVER (
        PARTITION BY listener_id, window_key
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, genres[1]) AS rank
FROM windowed_plays JOIN artists ON trim(artist_name, ' ') = lead_artist
WHERE inside_for_artists AND len(genres) > 0
GROUP BY listener_id, window_key, window_label, genres[1]
QUALIFY rank <= 50
