-- uses: first_credits
SELECT credit.artist_name, credit.artist_id, if(artists.artist_id IS NULL, 'NEW', 'UPDATE') AS status
FROM first_credits AS credit LEFT JOIN artists ON artists.artist_id = credit.artist_id
WHERE credit.artist_id IS NOT NULL AND credit.artist_name IS NOT NULL
    AND (image_url IS NULL OR genres IS NULL OR popularity IS NULL)
