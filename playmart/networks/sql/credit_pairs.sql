-- Every two artists credited in one item, in both orders, and each artist with itself.
-- uses: snapshot_items
SELECT DISTINCT artist_id, other_id
FROM snapshot_items,
    unnest(item ->> '$.track.artists[*].id') AS one (artist_id),
    unnest(item ->> '$.track.artists[*].id') AS other (other_id)
WHERE artist_id != '' AND other_id != ''
