WITH instants AS (
    SELECT listener_id, played_at, max(duration_ms) AS listed,
        lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at) AS next_at
    FROM plays WHERE played_at IS NOT NULL GROUP BY listener_id, played_at
), cut AS (
    SELECT *, date_diff('microsecond', played_at, next_at) // 1000 AS room,
        if(listed IS NULL, NULL, least(listed, room)) AS heard
    FROM instants
)
SELECT listener_id, played_at::DATE AS play_date, count(*) AS play_count,
    coalesce(sum(listed), 0)::BIGINT AS listed_ms, coalesce(sum(heard), 0)::BIGINT AS heard_ms,
    count(*) FILTER (heard < listed) AS cut_short_count
FROM cut
GROUP BY ALL
