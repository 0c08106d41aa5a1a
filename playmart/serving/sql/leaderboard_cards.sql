-- uses: top_tracks_rolling, top_artists_rolling, top_genres_rolling
SELECT listener_id, 'tracks' AS card, rank, track_name AS title,
    coalesce(nullif(artist_names, ''), 'Unknown Artist') AS subtitle, album_cover_url AS image_url, play_count
FROM top_tracks_rolling WHERE window_key = '30d' AND rank <= 5
UNION ALL
SELECT listener_id, 'artists', rank, artist_names, NULL, image_url, play_count
FROM top_artists_rolling WHERE window_key = '30d' AND rank <= 5
UNION ALL
SELECT listener_id, 'genres', rank,
    coalesce(array_to_string([
        upper(word[1]) || word[2:]
        FOR word IN string_split(coalesce(nullif(genre, ''), 'Unknown'), ' ') IF word != ''
    ], ' '), ''),
    NULL, NULL, play_count
FROM top_genres_rolling WHERE window_key = 'all_time' AND rank <= 5
