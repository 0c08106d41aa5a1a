-- The distinct first entries of the artist lists in the snapshots.
-- uses: snapshot_items
SELECT DISTINCT
    item ->> '$.track.artists[0].id' AS artist_id,
    item ->> '$.track.artists[0].name' AS artist_name
FROM snapshot_items
