-- uses: track_history
WITH accepted AS (
    SELECT * FROM track_history AS arrived
    WHERE NOT EXISTS (
        SELECT 1 FROM plays
        WHERE listener_id = arrived.listener_id AND played_at = arrived.played_at
            AND ingested_at > arrived.ingested_at)
)
SELECT * FROM plays ANTI JOIN accepted USING (listener_id, played_at)
UNION ALL BY NAME
SELECT * FROM accepted
