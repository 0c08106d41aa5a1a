SELECT date_trunc('month', played_at)::DATE AS month_start,
    coalesce(nullif(string_split(context_uri, ':')[2], ''), 'none') AS context_type,
    count(*) AS play_count, count(DISTINCT listener_id) AS listener_count,
    count(DISTINCT context_uri) AS context_count, sum(duration_ms) / 6e4 AS total_minutes,
    avg(explicit::INT) AS explicit_share
FROM plays
WHERE played_at IS NOT NULL
GROUP BY ALL
