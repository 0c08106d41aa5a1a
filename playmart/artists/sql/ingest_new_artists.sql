-- uses: listed_artists, fetched_artists, response_items
SELECT * FROM listed_artists
UNION ALL
SELECT * FROM fetched_artists ANTI JOIN artists USING (artist_id)
WHERE artist_id IN (SELECT item ->> '$.track.artists[0].id' FROM response_items)
