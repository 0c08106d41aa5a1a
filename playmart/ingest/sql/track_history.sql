-- uses: kept_items
SELECT * EXCLUDE (snapshot_id, item_position, credits, reason) FROM kept_items
