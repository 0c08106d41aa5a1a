-- uses: calendar_plays
WITH chart AS (
    SELECT listener_id, period_start::DATE AS month_start,
        row_number() OVER (
            PARTITION BY listener_id, period_start
            ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, lead_artist) AS rank,
        lead_artist AS artist_name, count(*) AS play_count
    FROM calendar_plays
    WHERE period_type = 'month' AND played_at IS NOT NULL AND lead_artist IS NOT NULL
    GROUP BY listener_id, period_start, lead_artist
    QUALIFY rank <= 50
)
SELECT entry.*,
    min(past.rank) FILTER (past.month_start + INTERVAL 1 MONTH = entry.month_start) AS previous_rank,
    CASE
        WHEN entry.rank < previous_rank THEN 'up' WHEN entry.rank > previous_rank THEN 'down'
        WHEN entry.rank = previous_rank THEN 'same' WHEN count(*) = 1 THEN 'new' ELSE 're_entry'
    END AS movement,
    count(*) AS months_on_chart
FROM chart AS entry JOIN chart AS past USING (listener_id, artist_name)
WHERE past.month_start <= entry.month_start
GROUP BY entry.listener_id, entry.month_start, entry.rank, entry.artist_name, entry.play_count
