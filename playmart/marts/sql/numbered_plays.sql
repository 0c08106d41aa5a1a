-- Each listener's plays with their place from the newest.
SELECT *, row_number() OVER (
    PARTITION BY listener_id
    ORDER BY played_at DESC NULLS FIRST, track_id, track_name, artist_names, album_name, album_cover_url,
        duration_ms, explicit, context_uri, ingested_at) AS place
FROM plays
