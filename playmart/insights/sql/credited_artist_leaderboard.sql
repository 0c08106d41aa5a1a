-- uses: kept_items
WITH credited AS (
    SELECT DISTINCT listener_id, played_at, duration_ms, credits[1] ->> 'id' AS first_id,
        credit ->> 'id' AS artist_id
    FROM kept_items, unnest(credits) AS listed (credit)
    WHERE artist_id != ''
)
SELECT listener_id,
    row_number() OVER (
        PARTITION BY listener_id
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, artist_id) AS rank,
    artist_id, artist_name, image_url, count(*) AS play_count,
    count(*) FILTER (artist_id = first_id) AS first_credit_count, sum(duration_ms) / 6e4 AS total_minutes
FROM credited LEFT JOIN artists USING (artist_id)
GROUP BY listener_id, artist_id, artist_name, image_url
QUALIFY rank <= 50
