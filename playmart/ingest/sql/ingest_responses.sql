-- uses: responses_with_items
SELECT * FROM snapshots
UNION ALL
SELECT (SELECT coalesce(max(snapshot_id), 0) FROM snapshots) + row_number() OVER (ORDER BY response_id),
    listener_id, collected_at, payload
FROM responses_with_items
