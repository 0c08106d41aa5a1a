-- uses: first_credits, backfill_plan, fetched_artists
SELECT
    (SELECT count(DISTINCT artist_id) FROM first_credits WHERE artist_name IS NOT NULL) AS history_artists,
    (SELECT count(*) FROM artists) AS stored_artists,
    count(*) AS wanted,
    count(artist_name) FILTER (status = 'NEW') AS added,
    count(artist_name) FILTER (status = 'UPDATE') AS updated,
    count(*) - count(artist_name) AS unresolved
FROM (SELECT DISTINCT artist_id, status FROM backfill_plan) LEFT JOIN fetched_artists USING (artist_id)
