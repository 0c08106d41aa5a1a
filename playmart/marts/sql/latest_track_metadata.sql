SELECT track_id, track_name, artist_names, album_cover_url,
    max(played_at) OVER (PARTITION BY track_id) AS last_played_at
FROM plays
WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY played_at DESC NULLS FIRST, artist_names, album_cover_url, track_name) = 1
