-- uses: checked_items
SELECT listener_id, played_at, count(*) AS copy_count, count(DISTINCT snapshot_id) AS snapshot_count,
    count(DISTINCT (track_id, track_name, duration_ms, context_uri)) AS version_count,
    min(ingested_at) AS first_collected_at, max(ingested_at) AS last_collected_at
FROM checked_items
WHERE reason IS NULL
GROUP BY ALL
HAVING copy_count > 1
