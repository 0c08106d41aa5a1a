-- uses: first_credits
SELECT * FROM first_credits WHERE artist_id IS NOT NULL AND artist_name IS NOT NULL
