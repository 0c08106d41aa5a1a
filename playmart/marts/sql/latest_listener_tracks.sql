-- Artists and cover at each listener's latest play of each track.
SELECT listener_id, track_id, artist_names, album_cover_url
FROM plays
QUALIFY row_number() OVER (
    PARTITION BY listener_id, track_id ORDER BY played_at DESC NULLS FIRST, artist_names, album_cover_url) = 1
