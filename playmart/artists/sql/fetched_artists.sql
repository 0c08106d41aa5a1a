-- Each artist's latest named document, as a new row of the dimension.
-- uses: parse_artist_documents
SELECT * EXCLUDE (lookup_id, doc_position, fetched_at),
    TIMESTAMP '2025-03-15 18:00:00' AS first_seen_at,
    first_seen_at AS last_updated_at,
    first_seen_at AS updated_at
FROM parse_artist_documents
WHERE artist_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY artist_id ORDER BY fetched_at DESC, lookup_id DESC, doc_position DESC) = 1
