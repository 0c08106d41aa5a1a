-- uses: track_history
SELECT listener_id, played_at::DATE AS play_date, count(*) AS play_count,
    count(DISTINCT track_id) AS distinct_track_count, sum(duration_ms)::BIGINT AS total_duration_ms
FROM track_history
GROUP BY ALL
