-- uses: top_tracks_calendar, top_genres_calendar
SELECT listener_id, entity,
    (row_number() OVER (
        PARTITION BY listener_id, entity ORDER BY period_start DESC NULLS FIRST, rank))::INT AS position,
    period_label, rank, track_id, name, play_count, total_minutes
FROM (
    SELECT *, 'track' AS entity, track_name AS name FROM top_tracks_calendar
    UNION ALL BY NAME
    SELECT *, 'genre' AS entity, genre AS name FROM top_genres_calendar
)
WHERE period_type = 'month'
QUALIFY position <= 50
