-- uses: led_plays
SELECT window_key, count(*) AS play_count, count(DISTINCT listener_id) AS listeners,
    count(DISTINCT track_id) AS tracks, count(DISTINCT lead_artist) AS artists
FROM led_plays,
    (VALUES ('7d', 7), ('30d', 30), ('90d', 90), ('180d', 180), ('365d', 365), ('all_time', NULL))
        AS windows (window_key, days),
    (SELECT TIMESTAMP '2025-01-15 18:00:00' AS as_of)
WHERE played_at <= as_of AND (days IS NULL OR played_at >= as_of - to_days(days))
GROUP BY ALL
