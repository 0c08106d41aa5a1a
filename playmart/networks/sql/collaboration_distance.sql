-- uses: credit_pairs
WITH RECURSIVE reached (artist_id, hops, via_artist_id) USING KEY (artist_id) AS (
    SELECT artist_id, 0, NULL::VARCHAR
    FROM (SELECT artist_id FROM credit_pairs GROUP BY ALL ORDER BY count(*) DESC, artist_id LIMIT 1)
    UNION ALL
    SELECT other_id, min(hops) + 1, min(artist_id)
    FROM reached JOIN credit_pairs USING (artist_id)
    WHERE other_id NOT IN (SELECT artist_id FROM recurring.reached)
    GROUP BY other_id
)
SELECT * FROM (SELECT DISTINCT artist_id FROM credit_pairs) LEFT JOIN reached USING (artist_id)
