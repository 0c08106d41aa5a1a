-- uses: led_plays
SELECT played_at::DATE - to_days(back::INT) AS window_start,
    played_at::DATE + to_days(7 - back::INT) AS window_end,
    genres[1] AS genre, count(*) AS play_count, sum(duration_ms) / 6e4 AS total_minutes
FROM led_plays JOIN artists ON trim(artist_name, ' ') = lead_artist, range(7) AS steps (back)
WHERE played_at IS NOT NULL AND genre IS NOT NULL
GROUP BY ALL
