-- uses: kept_items, track_history_incremental
SELECT listener_id, played_at, track_id, snapshot_id, ingested_at AS collected_at,
    (
        SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01')
        FROM plays WHERE listener_id = kept.listener_id
    ) AS high_water_mark
FROM kept_items AS kept ANTI JOIN track_history_incremental USING (listener_id, played_at)
