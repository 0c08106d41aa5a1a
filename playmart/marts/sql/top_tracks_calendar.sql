-- uses: calendar_plays, latest_listener_tracks
SELECT listener_id, period_type, period_start, period_label, track_id, track_name,
    latest.artist_names, latest.album_cover_url, count(*) AS play_count,
    sum(duration_ms) / 6e4 AS total_minutes,
    sum(duration_ms) / 36e5 AS total_hours,
    sum(duration_ms) / 864e5 AS total_days,
    max(played_at) AS last_played_at,
    row_number() OVER (
        PARTITION BY listener_id, period_type, period_start
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, track_name, track_id) AS rank
FROM calendar_plays JOIN latest_listener_tracks AS latest USING (listener_id, track_id)
GROUP BY listener_id, period_type, period_start, period_label, track_id, track_name,
    latest.artist_names, latest.album_cover_url
QUALIFY rank <= 50
