SELECT artist_id, row_number() OVER (ORDER BY first_seen_at DESC, artist_id) AS position, first_seen_at,
    image_url IS NULL AS missing_image,
    genres IS NULL AS missing_genres,
    popularity IS NULL AS missing_popularity
FROM artists
WHERE missing_image OR missing_genres OR missing_popularity
