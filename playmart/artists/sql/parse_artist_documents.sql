SELECT lookup_id, doc_position::INT AS doc_position, fetched_at,
    doc ->> 'id' AS artist_id,
    doc ->> 'name' AS artist_name,
    (
        SELECT image ->> 'url'
        FROM unnest(json_extract(doc, '$.images[*]')) WITH ORDINALITY AS images (image, place)
        ORDER BY coalesce(try_cast(regexp_extract(image ->> 'height', '^[+-]?\d+$') AS BIGINT), 0) DESC, place
        LIMIT 1
    ) AS image_url,
    doc ->> '$.external_urls.web' AS profile_url,
    coalesce(array_to_string(doc ->> '$.genres[*]', '|'), '') AS genres,
    try_cast(regexp_extract(doc ->> 'popularity', '^[+-]?\d+$') AS INT) AS popularity
FROM artist_lookups,
    unnest(json_extract(if(json_valid(payload), payload, NULL), '$.artists[*]'))
        WITH ORDINALITY AS docs (doc, doc_position)
WHERE artist_id != ''
