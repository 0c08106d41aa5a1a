WITH transitions AS (
    SELECT min(track_id) AS track_id, lead(min(track_id)) OVER in_order AS next_track_id
    FROM plays
    WHERE played_at IS NOT NULL AND track_id IS NOT NULL
    GROUP BY listener_id, played_at
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at)
    QUALIFY lead(played_at) OVER in_order <= played_at + INTERVAL 30 MINUTE
)
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY count(*) DESC, next_track_id) AS rank,
    next_track_id, count(*) AS transition_count,
    count(*) / sum(count(*)) OVER (PARTITION BY track_id) AS transition_share
FROM transitions
GROUP BY track_id, next_track_id
QUALIFY rank <= 5
