-- uses: newly_loaded_plays
SELECT listener_id, played_at::DATE AS play_date, count(*) AS play_count,
    count(DISTINCT track_id) AS distinct_track_count, sum(duration_ms)::BIGINT AS total_duration_ms,
    bool_or(loaded) AS refreshed
FROM (
    SELECT *, false AS loaded FROM plays ANTI JOIN newly_loaded_plays USING (listener_id, played_at)
    UNION ALL BY NAME
    SELECT *, true AS loaded FROM newly_loaded_plays
)
GROUP BY ALL
