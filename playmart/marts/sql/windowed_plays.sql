-- Each play beside each window, with whether it lies inside by each of the three kinds of anchor.
-- uses: led_plays
SELECT *,
    coalesce('Past ' || days || ' days', 'All time') AS window_label,
    days IS NULL OR played_at + to_days(days) >= max(played_at) OVER listener AS inside,
    track_id IS NOT NULL AND (days IS NULL
        OR played_at + to_days(days) >= max(played_at) FILTER (track_id IS NOT NULL) OVER listener
    ) AS inside_for_tracks,
    lead_artist IS NOT NULL AND (days IS NULL
        OR played_at + to_days(days) >= max(played_at) FILTER (lead_artist IS NOT NULL) OVER listener
    ) AS inside_for_artists
FROM led_plays,
    (VALUES ('7d', 7), ('30d', 30), ('90d', 90), ('180d', 180), ('365d', 365), ('all_time', NULL))
        AS windows (window_key, days)
WINDOW listener AS (PARTITION BY listener_id)
