-- uses: numbered_plays
SELECT listener_id, played_at, played_at::DATE::TIMESTAMP AS played_at_date, track_id, track_name,
    artist_names, album_name, album_cover_url, duration_ms, duration_ms / 6e4 AS duration_minutes,
    explicit, context_uri, ingested_at
FROM numbered_plays
WHERE place <= 50
