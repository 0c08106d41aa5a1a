-- uses: daily_listening_totals
SELECT listener_id, play_date,
    (row_number() OVER (PARTITION BY listener_id ORDER BY play_date DESC))::INT AS position,
    play_count, distinct_track_count, total_minutes
FROM daily_listening_totals
WHERE play_date >= DATE '2024-12-01'
