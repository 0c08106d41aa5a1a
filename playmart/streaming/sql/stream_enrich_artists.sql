-- uses: listed_artists, fetched_artists, first_credits
SELECT * FROM listed_artists
UNION ALL
SELECT * FROM fetched_artists ANTI JOIN artists USING (artist_id) SEMI JOIN first_credits USING (artist_id)
