WITH monthly AS (
    SELECT listener_id, track_id, date_trunc('month', played_at)::DATE AS month_start,
        min(played_at) OVER (PARTITION BY listener_id, track_id) >= month_start AS is_new
    FROM plays WHERE played_at IS NOT NULL AND track_id IS NOT NULL
)
SELECT listener_id, month_start, count(*) AS play_count, count(DISTINCT track_id) AS distinct_track_count,
    count(DISTINCT track_id) FILTER (is_new) AS new_track_count, avg(is_new::INT) AS new_play_share,
    (
        SELECT count(DISTINCT track_id) FROM monthly AS past
        WHERE past.listener_id = present.listener_id AND past.month_start <= present.month_start
    ) AS known_track_count
FROM monthly AS present
GROUP BY listener_id, month_start
