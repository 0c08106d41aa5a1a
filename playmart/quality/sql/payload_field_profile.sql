WITH RECURSIVE nodes AS (
    SELECT snapshot_id, collected_at, NULL::VARCHAR AS path, try_cast(payload AS JSON) AS node
    FROM snapshots WHERE json_type(node) = 'OBJECT'
    UNION ALL
    SELECT snapshot_id, collected_at,
        if(json_type(node) = 'ARRAY', nodes.path || '[]', concat_ws('.', nodes.path, child.key)), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT path,
    CASE
        WHEN json_type(node) = 'VARCHAR' THEN 'string'
        WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(node))
    END AS json_type,
    count(*) AS value_count, count(DISTINCT snapshot_id) AS snapshot_count,
    min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
