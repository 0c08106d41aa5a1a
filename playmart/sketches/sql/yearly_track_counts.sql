SELECT play_year, track_id, count(*) AS play_count,
    (sum(count(*)) OVER (PARTITION BY play_year))::BIGINT AS year_plays
FROM (SELECT year(played_at) AS play_year, track_id FROM plays)
WHERE play_year IS NOT NULL AND track_id IS NOT NULL
GROUP BY play_year, track_id
