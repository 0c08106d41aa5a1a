-- uses: checked_items
SELECT snapshot_id, 0 AS item_position, listener_id, collected_at, 'bad_json' AS reason
FROM snapshots WHERE NOT json_valid(payload)
UNION ALL
SELECT snapshot_id, item_position, listener_id, ingested_at, reason
FROM checked_items WHERE reason IS NOT NULL
