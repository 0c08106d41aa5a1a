-- Every snapshot item with the columns of a play and the reason to refuse it.
-- uses: snapshot_items
SELECT listener_id, played_at,
    item ->> '$.track.id' AS track_id,
    item ->> '$.track.name' AS track_name,
    nullif(array_to_string(list_sort(item ->> '$.track.artists[*].name'), ', '), '') AS artist_names,
    item ->> '$.track.album.name' AS album_name,
    (
        SELECT image ->> 'url'
        FROM unnest(json_extract(item, '$.track.album.images[*]')) WITH ORDINALITY AS images (image, place)
        ORDER BY try_cast(regexp_extract(image ->> 'height', '^[+-]?\d+$') AS BIGINT) DESC NULLS LAST, place
        LIMIT 1
    ) AS album_cover_url,
    try_cast(regexp_extract(item ->> '$.track.duration_ms', '^[+-]?\d+$') AS INT) AS duration_ms,
    (item ->> '$.track.explicit') = 'true' AS explicit,
    item ->> '$.context.uri' AS context_uri,
    collected_at AS ingested_at,
    snapshot_id, item_position,
    json_extract(item, '$.track.artists[*]') AS credits,
    CASE
        WHEN (item ->> 'played_at') IS NULL THEN 'missing_time'
        WHEN played_at IS NULL THEN 'bad_time'
        WHEN (item ->> '$.track.duration_ms') != '' AND duration_ms IS NULL THEN 'bad_duration'
        WHEN (item ->> '$.track.explicit') NOT IN ('true', 'false') THEN 'bad_explicit'
    END AS reason
FROM snapshot_items
