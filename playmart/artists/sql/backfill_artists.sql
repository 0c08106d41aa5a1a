-- uses: listed_artists, upsert_artists, backfill_plan
SELECT * FROM listed_artists ANTI JOIN backfill_plan USING (artist_id)
UNION ALL
SELECT * FROM upsert_artists SEMI JOIN backfill_plan USING (artist_id)
