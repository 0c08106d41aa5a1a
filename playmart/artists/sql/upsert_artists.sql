-- uses: listed_artists, fetched_artists
SELECT * FROM listed_artists ANTI JOIN fetched_artists USING (artist_id)
UNION ALL
SELECT fetched.* REPLACE (coalesce(artists.first_seen_at, fetched.first_seen_at) AS first_seen_at)
FROM fetched_artists AS fetched LEFT JOIN artists USING (artist_id)
