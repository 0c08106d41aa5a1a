-- uses: calendar_plays
SELECT listener_id, period_type, period_start, period_label, lead_artist AS artist_names, image_url,
    count(*) AS play_count,
    sum(duration_ms) / 6e4 AS total_minutes,
    sum(duration_ms) / 36e5 AS total_hours,
    sum(duration_ms) / 864e5 AS total_days,
    max(played_at) AS last_played_at,
    row_number() OVER (
        PARTITION BY listener_id, period_type, period_start
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, lead_artist, artist_id) AS rank
FROM calendar_plays LEFT JOIN artists ON trim(artist_name, ' ') = lead_artist
WHERE lead_artist IS NOT NULL
GROUP BY listener_id, period_type, period_start, period_label, lead_artist, artist_id, image_url
QUALIFY rank <= 50
