SELECT played_at, listener_id, track_name, artist_names, context_uri, ingested_at
FROM plays
WHERE played_at <= TIMESTAMP '2025-01-15 18:00:00'
ORDER BY played_at DESC, listener_id, track_name, artist_names, context_uri, ingested_at
LIMIT 20
