-- uses: led_plays
WITH RECURSIVE steps AS (
    SELECT min(lead_artist) AS src, lead(min(lead_artist)) OVER in_order AS dst,
        lead(played_at) OVER in_order <= played_at + INTERVAL 30 MINUTE AS close
    FROM led_plays
    WHERE played_at IS NOT NULL AND lead_artist IS NOT NULL
    GROUP BY listener_id, played_at
    WINDOW in_order AS (PARTITION BY listener_id ORDER BY played_at)
), edges AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
    FROM steps WHERE close AND src != dst GROUP BY src, dst
), scores AS (
    SELECT 0 AS iteration, src AS name, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT src FROM steps)
    UNION ALL
    SELECT iteration + 1, name, n, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n)
    FROM scores
    LEFT JOIN (SELECT dst, sum(score * share) AS inflow FROM scores JOIN edges ON src = name GROUP BY dst)
        ON dst = name,
        (SELECT coalesce(sum(score), 0) AS stranded FROM scores ANTI JOIN edges ON src = name)
    WHERE iteration < 20
)
SELECT name AS artist_name, score FROM scores WHERE iteration = 20
