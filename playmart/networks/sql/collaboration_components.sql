-- uses: credit_pairs
WITH RECURSIVE reached AS (
    SELECT artist_id, artist_id AS origin
    FROM credit_pairs GROUP BY artist_id HAVING min(other_id) = artist_id
    UNION
    SELECT other_id, origin FROM reached JOIN credit_pairs USING (artist_id) WHERE origin < other_id
)
SELECT artist_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
    collaborator_count
FROM (SELECT artist_id, min(origin) AS component_id FROM reached GROUP BY ALL)
JOIN (SELECT artist_id, count(*) - 1 AS collaborator_count FROM credit_pairs GROUP BY ALL) USING (artist_id)
