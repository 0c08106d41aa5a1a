-- The plays of the snapshots beyond their listener's high-water mark.
-- uses: track_history
SELECT * FROM track_history AS loaded
WHERE ingested_at > (
    SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01')
    FROM plays WHERE listener_id = loaded.listener_id)
