-- uses: first_credits, fetched_artists
SELECT artist_id, (row_number() OVER (ORDER BY artist_id) - 1) // 50 + 1 AS request_id,
    artist_name IS NOT NULL AS resolved, artist_name
FROM (SELECT artist_id FROM first_credits WHERE artist_id != '' EXCEPT SELECT artist_id FROM artists)
LEFT JOIN fetched_artists USING (artist_id)
