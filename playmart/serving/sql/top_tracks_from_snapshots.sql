-- uses: track_history
WITH recent AS (
    SELECT listener_id, played_at, track_id, track_name, duration_ms,
        first_value(artist_names) OVER newest AS artist_names,
        first_value(album_cover_url) OVER newest AS album_cover_url
    FROM track_history
    WHERE track_id IS NOT NULL
    WINDOW newest AS (PARTITION BY listener_id, track_id ORDER BY played_at DESC)
    QUALIFY played_at >= max(played_at) OVER (PARTITION BY listener_id) - INTERVAL 30 DAY
)
SELECT listener_id, track_id, track_name, artist_names, album_cover_url, count(*) AS play_count,
    sum(duration_ms) / 6e4 AS total_minutes, max(played_at) AS last_played_at,
    row_number() OVER (
        PARTITION BY listener_id
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, track_name, track_id) AS rank
FROM recent
GROUP BY listener_id, track_id, track_name, artist_names, album_cover_url
QUALIFY rank <= 50
