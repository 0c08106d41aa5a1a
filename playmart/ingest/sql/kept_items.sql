-- The winning copy of every play in the snapshots.
-- uses: checked_items
SELECT * FROM checked_items
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY listener_id, played_at ORDER BY ingested_at DESC, snapshot_id DESC, item_position) = 1
