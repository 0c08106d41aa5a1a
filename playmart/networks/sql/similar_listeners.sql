WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY listener_id) AS size
    FROM (SELECT DISTINCT listener_id, track_id FROM plays WHERE track_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.listener_id AS listener_a, b.listener_id AS listener_b, count(*) AS shared_tracks,
    count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM sets AS a JOIN sets AS b USING (track_id)
WHERE a.listener_id < b.listener_id
GROUP BY ALL
HAVING similarity >= 0.5
