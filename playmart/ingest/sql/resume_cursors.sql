WITH cursors AS (
    SELECT listener_id, collected_at, if(json_valid(payload), payload, NULL) ->> '$.cursors.after' AS after
    FROM snapshots
    WHERE after IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id ORDER BY collected_at DESC, snapshot_id DESC) = 1
)
SELECT listener_id,
    try_cast(regexp_extract(after, '^[+-]?\d+$') AS BIGINT) AS after_ms,
    collected_at AS cursor_collected_at
FROM (SELECT DISTINCT listener_id FROM snapshots) LEFT JOIN cursors USING (listener_id)
