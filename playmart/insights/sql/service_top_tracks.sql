-- uses: calendar_plays
SELECT period_type, period_start,
    row_number() OVER (
        PARTITION BY period_type, period_start
        ORDER BY count(*) DESC, sum(duration_ms) DESC NULLS FIRST, track_id) AS rank,
    track_id, first(track_name ORDER BY played_at DESC, track_name) AS track_name, count(*) AS play_count,
    count(DISTINCT listener_id) AS listener_count, sum(duration_ms) / 6e4 AS total_minutes
FROM calendar_plays
WHERE played_at IS NOT NULL AND track_id IS NOT NULL
GROUP BY period_type, period_start, track_id
QUALIFY rank <= 50
