-- uses: recent_tracks, daily_listening_totals, listening_totals_windows
-- uses: top_tracks_calendar, top_artists_calendar, top_tracks_rolling, top_artists_rolling
WITH nulls AS (
    SELECT 'track_history' AS model, count(*) - count(COLUMNS(['played_at', 'track_id'])) FROM plays
    UNION ALL BY NAME
    SELECT 'recent_tracks' AS model, count(*) - count(COLUMNS(['played_at', 'track_id'])) FROM recent_tracks
    UNION ALL BY NAME
    SELECT 'top_tracks_calendar' AS model,
        count(*) - count(COLUMNS(['period_type', 'period_start', 'track_id', 'play_count', 'rank']))
    FROM top_tracks_calendar
    UNION ALL BY NAME
    SELECT 'top_artists_calendar' AS model,
        count(*) - count(COLUMNS(['period_type', 'period_start', 'artist_names', 'play_count', 'rank']))
    FROM top_artists_calendar
    UNION ALL BY NAME
    SELECT 'top_tracks_rolling' AS model,
        count(*) - count(COLUMNS(['window_key', 'track_id', 'play_count', 'rank']))
    FROM top_tracks_rolling
    UNION ALL BY NAME
    SELECT 'top_artists_rolling' AS model,
        count(*) - count(COLUMNS(['window_key', 'artist_names', 'play_count', 'rank']))
    FROM top_artists_rolling
    UNION ALL BY NAME
    SELECT 'daily_listening_totals' AS model, count(*) - count(COLUMNS(['play_date', 'play_count']))
    FROM daily_listening_totals
    UNION ALL BY NAME
    SELECT 'listening_totals_windows' AS model, count(*) - count(COLUMNS(['window_key', 'play_count']))
    FROM listening_totals_windows
), periods (period_type) AS (
    VALUES ('month'), ('year')
), windows (window_key) AS (
    VALUES ('7d'), ('30d'), ('90d'), ('180d'), ('365d'), ('all_time')
), results AS (
    SELECT model, column_name, 'not_null' AS test, failures
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (model)) INTO NAME column_name VALUE failures)
    UNION ALL
    SELECT 'top_tracks_calendar', 'period_type', 'accepted_values', count(DISTINCT period_type)
    FROM top_tracks_calendar ANTI JOIN periods USING (period_type)
    UNION ALL
    SELECT 'top_artists_calendar', 'period_type', 'accepted_values', count(DISTINCT period_type)
    FROM top_artists_calendar ANTI JOIN periods USING (period_type)
    UNION ALL
    SELECT 'top_tracks_rolling', 'window_key', 'accepted_values', count(DISTINCT window_key)
    FROM top_tracks_rolling ANTI JOIN windows USING (window_key)
    UNION ALL
    SELECT 'top_artists_rolling', 'window_key', 'accepted_values', count(DISTINCT window_key)
    FROM top_artists_rolling ANTI JOIN windows USING (window_key)
    UNION ALL
    SELECT 'listening_totals_windows', 'window_key', 'accepted_values', count(DISTINCT window_key)
    FROM listening_totals_windows ANTI JOIN windows USING (window_key)
    UNION ALL
    SELECT 'recent_tracks', 'played_at', 'unique', count(*)
    FROM (SELECT 1 FROM recent_tracks GROUP BY listener_id, played_at HAVING count(played_at) > 1)
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
