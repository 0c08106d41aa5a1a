WITH days AS (
    SELECT DISTINCT listener_id, played_at::DATE AS day FROM plays WHERE played_at IS NOT NULL
), starts AS (
    SELECT listener_id, day AS first_day FROM days EXCEPT SELECT listener_id, day + 1 FROM days
), ends AS (
    SELECT listener_id, day FROM days EXCEPT SELECT listener_id, day - 1 FROM days
), streaks AS (
    SELECT listener_id, first_day, min(day) AS last_day, last_day - first_day + 1 AS length
    FROM starts JOIN ends USING (listener_id) WHERE day >= first_day GROUP BY listener_id, first_day
)
SELECT listener_id, sum(length)::BIGINT AS active_days, count(*) AS streak_count, max(length) AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_start,
    first(last_day ORDER BY length DESC, first_day) AS longest_end,
    first(length ORDER BY first_day DESC) AS latest_days
FROM streaks
GROUP BY ALL
