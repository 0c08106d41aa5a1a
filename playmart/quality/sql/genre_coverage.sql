-- uses: led_plays
WITH matched AS (
    SELECT date_trunc('month', played_at)::DATE AS month_start, lead_artist,
        (SELECT count(*) FROM artists WHERE trim(artist_name, ' ') = lead_artist) AS matches,
        (SELECT count(*) FROM artists WHERE trim(artist_name, ' ') = lead_artist AND len(genres) > 0)
            AS usable
    FROM led_plays WHERE played_at IS NOT NULL
)
SELECT month_start,
    CASE
        WHEN lead_artist IS NULL THEN 'no_artist' WHEN matches = 0 THEN 'unmatched'
        WHEN usable = 0 THEN 'no_genre' WHEN usable = 1 THEN 'counted' ELSE 'multiplied'
    END AS outcome,
    count(*) AS play_count, count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS play_share
FROM matched
GROUP BY month_start, outcome
