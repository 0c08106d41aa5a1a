-- uses: led_plays
WITH shared AS (
    SELECT trim(artist_name, ' ') AS artist_name, count(*) AS artist_count,
        count(*) FILTER (len(genres) > 0) AS with_genres_count
    FROM artists GROUP BY 1 HAVING artist_count > 1
)
SELECT shared.*, count(listener_id) AS play_count, count(DISTINCT listener_id) AS listener_count
FROM shared LEFT JOIN led_plays ON lead_artist = artist_name
GROUP BY ALL
