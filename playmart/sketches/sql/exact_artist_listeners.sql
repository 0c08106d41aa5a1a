-- uses: calendar_plays
SELECT period_type, period_start, lead_artist AS artist_name, count(*) AS play_count,
    count(DISTINCT listener_id) AS listeners
FROM calendar_plays
WHERE played_at IS NOT NULL AND lead_artist IS NOT NULL
GROUP BY ALL
