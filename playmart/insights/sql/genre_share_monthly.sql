-- uses: led_plays
WITH names AS (
    SELECT trim(artist_name, ' ') AS lead_artist, list(DISTINCT genre) AS all_genres
    FROM artists, unnest(genres) AS listed (genre) WHERE genre != '' GROUP BY ALL
), parts AS (
    SELECT date_trunc('month', played_at)::DATE AS month_start, unnest(all_genres) AS genre,
        1 / len(all_genres) AS weight
    FROM led_plays JOIN names USING (lead_artist) WHERE played_at IS NOT NULL
)
SELECT month_start, genre, sum(weight) AS weighted_plays,
    sum(weight) / sum(sum(weight)) OVER (PARTITION BY month_start) AS genre_share
FROM parts
GROUP BY month_start, genre
