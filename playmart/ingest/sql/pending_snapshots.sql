SELECT snapshot_id, listener_id, collected_at FROM snapshots
WHERE collected_at > (
    SELECT coalesce(max(ingested_at), TIMESTAMP '1970-01-01')
    FROM plays WHERE listener_id = snapshots.listener_id)
