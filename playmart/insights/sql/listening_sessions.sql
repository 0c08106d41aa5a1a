WITH marked AS (
    SELECT *, coalesce(played_at > lag(played_at) OVER in_order + INTERVAL 30 MINUTE, true) AS starts
    FROM plays WHERE played_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at)
)
SELECT listener_id, number::BIGINT AS session_number, min(played_at) AS first_played_at,
    max(played_at) AS last_played_at, count(*) AS play_count,
    count(DISTINCT track_id) AS distinct_track_count, sum(duration_ms) / 6e4 AS total_minutes
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY listener_id ORDER BY played_at) AS number FROM marked)
GROUP BY ALL
