-- uses: snapshot_items
WITH pages AS (
    SELECT snapshot_id, count(*)::INT AS item_count, min(played_at) AS oldest, max(played_at) AS newest
    FROM snapshot_items GROUP BY ALL HAVING oldest IS NOT NULL
)
SELECT snapshot_id, listener_id, item_count,
    max(newest) OVER (
        PARTITION BY listener_id ORDER BY collected_at, snapshot_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start,
    oldest AS gap_end
FROM pages JOIN snapshots USING (snapshot_id)
QUALIFY gap_start < gap_end
    AND item_count >= coalesce(try_cast(regexp_extract(payload ->> 'limit', '^[+-]?\d+$') AS BIGINT), 20)
