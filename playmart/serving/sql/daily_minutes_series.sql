-- uses: daily_listening_totals
WITH ends AS (
    SELECT listener_id, DATE '2025-01-15' AS today, greatest(max(played_at)::DATE, today) AS last_day
    FROM plays WHERE played_at IS NOT NULL GROUP BY listener_id
), days AS (
    SELECT listener_id, today, last_day - back::INT AS play_date FROM ends, range(90) AS steps (back)
    UNION
    SELECT listener_id, today, today FROM ends
)
SELECT listener_id,
    (row_number() OVER (PARTITION BY listener_id ORDER BY play_date = today, play_date))::INT AS position,
    play_date, floor(coalesce(total_minutes, 0) * 100 + 0.5) / 100 AS minutes
FROM days LEFT JOIN daily_listening_totals USING (listener_id, play_date)
