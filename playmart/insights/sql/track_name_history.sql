WITH changes AS (
    SELECT track_id, ingested_at, min(track_name) AS name
    FROM plays
    WHERE track_id IS NOT NULL AND track_name IS NOT NULL
    GROUP BY track_id, ingested_at
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY track_id ORDER BY ingested_at)
)
SELECT track_id, (row_number() OVER in_order)::INT AS version, name AS track_name,
    ingested_at AS valid_from, lead(ingested_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY track_id ORDER BY ingested_at)
