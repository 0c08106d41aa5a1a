-- The report of a refresh, over the tables as the refresh leaves them.
-- uses: responses_with_items, top_tracks_rolling, top_genres_rolling
SELECT id AS listener_id,
    (SELECT count(*) FROM responses_with_items WHERE listener_id = id) AS snapshots_added,
    (SELECT count(*) FROM plays WHERE listener_id = id) AS play_count,
    (SELECT max(played_at) FROM plays WHERE listener_id = id) AS last_played_at,
    (SELECT track_id FROM top_tracks_rolling WHERE listener_id = id AND window_key = '30d' AND rank = 1)
        AS top_track_id,
    (SELECT genre FROM top_genres_rolling WHERE listener_id = id AND window_key = 'all_time' AND rank = 1)
        AS top_genre,
    (
        SELECT CASE
            WHEN max(collected_at) >= TIMESTAMP '2025-03-15 15:00:00' THEN 'pass'
            WHEN max(collected_at) >= TIMESTAMP '2025-03-15 12:00:00' THEN 'warn'
            ELSE 'error'
        END
        FROM snapshots WHERE listener_id = id
    ) AS freshness
FROM (SELECT listener_id AS id FROM plays UNION SELECT listener_id FROM snapshots)
