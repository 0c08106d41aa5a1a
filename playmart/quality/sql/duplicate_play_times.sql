SELECT listener_id, played_at, count(*) AS row_count, count(DISTINCT plays) AS distinct_row_count
FROM plays
GROUP BY listener_id, played_at
HAVING row_count > 1
