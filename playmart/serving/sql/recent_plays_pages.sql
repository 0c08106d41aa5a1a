-- uses: numbered_plays
SELECT listener_id, ceil(place / 10)::INT AS page, (place - 10 * (page - 1))::INT AS row_on_page, track_name,
    coalesce(nullif(artist_names, ''), 'Unknown') AS artist_display, album_name, played_at
FROM numbered_plays
WHERE place <= 50
