-- uses: top_tracks_rolling, top_artists_rolling, top_genres_rolling
SELECT listener_id, window_key, window_label, rank, entity, name, track_id, artist_names, image_url,
       play_count, total_minutes, total_hours, total_days, last_played_at
FROM (
    SELECT *, 'track' AS entity, track_name AS name, album_cover_url AS image_url FROM top_tracks_rolling
    UNION ALL BY NAME
    SELECT * EXCLUDE (artist_names), 'artist' AS entity, artist_names AS name FROM top_artists_rolling
    UNION ALL BY NAME
    SELECT *, 'genre' AS entity, genre AS name FROM top_genres_rolling
)
WHERE window_key = '30d'
