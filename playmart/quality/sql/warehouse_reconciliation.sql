-- uses: snapshot_items
SELECT *, latest_raw_played_at IS NOT DISTINCT FROM latest_fact_played_at AS in_sync
FROM (
    SELECT id AS listener_id,
        (SELECT count(*) FROM plays WHERE listener_id = id) AS plays_row_count,
        (SELECT max(played_at) FROM snapshot_items WHERE listener_id = id) AS latest_raw_played_at,
        (SELECT max(played_at) FROM plays WHERE listener_id = id) AS latest_fact_played_at
    FROM (SELECT listener_id AS id FROM plays UNION SELECT listener_id FROM snapshots)
)
