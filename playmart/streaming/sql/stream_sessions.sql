-- uses: snapshot_items
WITH marked AS (
    SELECT *, coalesce(played_at > lag(played_at) OVER in_order + INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT listener_id, played_at FROM snapshot_items WHERE played_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at)
)
SELECT listener_id, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
    count(*) AS play_count
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY listener_id ORDER BY played_at) AS number FROM marked)
GROUP BY listener_id, number
