-- uses: listening_totals_windows, daily_listening_totals, get_recent
-- uses: top_tracks_rolling, top_artists_rolling, top_genres_rolling
WITH sections AS (
    SELECT 'totals' AS section, 1::BIGINT AS position, * FROM listening_totals_windows WHERE window_key = 'all_time'
    UNION ALL BY NAME
    SELECT 'daily' AS section, row_number() OVER (PARTITION BY listener_id ORDER BY play_date) AS position, *
    FROM daily_listening_totals
    UNION ALL BY NAME
    SELECT 'tracks' AS section, rank AS position, * FROM top_tracks_rolling WHERE window_key = '30d'
    UNION ALL BY NAME
    SELECT 'artists' AS section, rank AS position, * FROM top_artists_rolling WHERE window_key = '30d'
    UNION ALL BY NAME
    SELECT 'genres' AS section, rank AS position, * FROM top_genres_rolling WHERE window_key = 'all_time'
    UNION ALL BY NAME
    SELECT 'recent' AS section, * FROM get_recent
)
SELECT listener_id, section, position, played_at, play_date, track_id, track_name, artist_names, album_name,
    album_cover_url, image_url, genre, play_count, distinct_artist_count, total_minutes, total_hours, total_days,
    last_played_at
FROM sections
WHERE listener_id = (SELECT listener_id FROM plays GROUP BY listener_id ORDER BY count(*) DESC, listener_id LIMIT 1)
