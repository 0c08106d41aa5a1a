WITH recent AS (
    SELECT * FROM plays
    WHERE track_id IS NOT NULL
    QUALIFY played_at >= max(played_at) OVER (PARTITION BY listener_id) - INTERVAL 30 DAY
)
SELECT listener_id,
    row_number() OVER (
        PARTITION BY listener_id
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, track_id) AS rank,
    track_id, count(*) AS play_count, sum(duration_ms) / 6e4 AS total_minutes,
    max(played_at) AS last_played_at
FROM recent
GROUP BY listener_id, track_id
QUALIFY rank <= 50
