-- uses: recent_tracks, daily_listening_totals, listening_totals_windows
-- uses: top_tracks_calendar, top_artists_calendar, top_tracks_rolling, top_artists_rolling
WITH models AS (
    SELECT 'track_history' AS model, ['played_at', 'track_id'] AS required, * FROM plays
    UNION ALL BY NAME
    SELECT 'recent_tracks' AS model, ['played_at', 'track_id'] AS required, *,
        count(played_at) OVER (PARTITION BY listener_id, played_at) AS copies
    FROM recent_tracks
    UNION ALL BY NAME
    SELECT 'top_tracks_calendar' AS model,
        ['period_type', 'period_start', 'track_id', 'play_count', 'rank'] AS required, *
    FROM top_tracks_calendar
    UNION ALL BY NAME
    SELECT 'top_artists_calendar' AS model,
        ['period_type', 'period_start', 'artist_names', 'play_count', 'rank'] AS required, *
    FROM top_artists_calendar
    UNION ALL BY NAME
    SELECT 'top_tracks_rolling' AS model, ['window_key', 'track_id', 'play_count', 'rank'] AS required, *
    FROM top_tracks_rolling
    UNION ALL BY NAME
    SELECT 'top_artists_rolling' AS model, ['window_key', 'artist_names', 'play_count', 'rank'] AS required, *
    FROM top_artists_rolling
    UNION ALL BY NAME
    SELECT 'daily_listening_totals' AS model, ['play_date', 'play_count'] AS required, * FROM daily_listening_totals
    UNION ALL BY NAME
    SELECT 'listening_totals_windows' AS model, ['window_key', 'play_count'] AS required, *
    FROM listening_totals_windows
), offending AS (
    SELECT *, 'not_null' AS test
    FROM (SELECT *, unnest(required) AS column_name FROM models)
    WHERE CASE column_name
        WHEN 'played_at' THEN played_at IS NULL WHEN 'play_date' THEN play_date IS NULL
        WHEN 'period_type' THEN period_type IS NULL WHEN 'period_start' THEN period_start IS NULL
        WHEN 'window_key' THEN window_key IS NULL WHEN 'rank' THEN rank IS NULL
        WHEN 'track_id' THEN track_id IS NULL WHEN 'artist_names' THEN artist_names IS NULL
        WHEN 'play_count' THEN play_count IS NULL
    END
    UNION ALL
    SELECT *, 'period_type', 'accepted_values' FROM models WHERE period_type NOT IN ('month', 'year')
    UNION ALL
    SELECT *, 'window_key', 'accepted_values' FROM models
    WHERE window_key NOT IN ('7d', '30d', '90d', '180d', '365d', 'all_time')
    UNION ALL
    SELECT *, 'played_at', 'unique' FROM models WHERE copies > 1
), log_age AS (
    SELECT max(collected_at) AS last_collected_at, TIMESTAMP '2025-03-15 18:00:00' - last_collected_at AS age
    FROM snapshots
)
SELECT model, column_name, test, 'error' AS severity, listener_id, played_at, play_date, period_type, period_start,
    window_key, rank, track_id, artist_names, play_count
FROM offending
UNION ALL BY NAME
SELECT 'snapshots' AS model, 'collected_at' AS column_name, 'freshness' AS test,
    if(age <= INTERVAL 6 HOURS, 'warn', 'error') AS severity, last_collected_at
FROM log_age
WHERE age IS NULL OR age > INTERVAL 3 HOURS
