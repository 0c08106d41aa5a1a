-- uses: recent_tracks, daily_listening_totals, listening_totals_windows
-- uses: top_tracks_calendar, top_artists_calendar, top_genres_calendar
-- uses: top_tracks_rolling, top_artists_rolling, top_genres_rolling
SELECT 'recent_tracks' AS mart, count(*) AS row_count, count(DISTINCT listener_id) AS listener_count,
    count(*) AS play_total FROM recent_tracks
UNION ALL
SELECT 'daily_listening_totals', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM daily_listening_totals
UNION ALL
SELECT 'listening_totals_windows', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM listening_totals_windows
UNION ALL
SELECT 'top_tracks_calendar', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM top_tracks_calendar
UNION ALL
SELECT 'top_tracks_rolling', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM top_tracks_rolling
UNION ALL
SELECT 'top_artists_calendar', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM top_artists_calendar
UNION ALL
SELECT 'top_artists_rolling', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM top_artists_rolling
UNION ALL
SELECT 'top_genres_calendar', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM top_genres_calendar
UNION ALL
SELECT 'top_genres_rolling', count(*), count(DISTINCT listener_id),
    coalesce(sum(play_count), 0)::BIGINT FROM top_genres_rolling
