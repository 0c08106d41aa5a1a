-- uses: led_plays
WITH counted AS (
    SELECT *,
        count(*) OVER track AS track_plays, sum(duration_ms) OVER track AS track_ms,
        count(*) OVER artist AS artist_plays, sum(duration_ms) OVER artist AS artist_ms,
        count(*) OVER (PARTITION BY listener_id, played_at::DATE) AS day_plays,
        year(min(played_at) OVER (PARTITION BY listener_id, lead_artist)) AS first_year
    FROM led_plays
    WHERE played_at IS NOT NULL
    WINDOW track AS (PARTITION BY listener_id, year(played_at), track_id),
        artist AS (PARTITION BY listener_id, year(played_at), lead_artist)
)
SELECT listener_id, year(played_at)::INT AS play_year, count(*) AS play_count,
    count(DISTINCT played_at::DATE) AS active_days, count(DISTINCT track_id) AS distinct_track_count,
    sum(duration_ms) / 6e4 AS total_minutes,
    any_value(track_id ORDER BY track_plays DESC, track_ms DESC NULLS FIRST, track_id) AS top_track_id,
    any_value(lead_artist ORDER BY artist_plays DESC, artist_ms DESC NULLS FIRST, lead_artist) AS top_artist,
    count(DISTINCT lead_artist) FILTER (first_year = year(played_at)) AS new_artist_count,
    first(played_at::DATE ORDER BY day_plays DESC, played_at) AS busiest_date
FROM counted
GROUP BY ALL
