-- uses: kept_items
SELECT listener_id, played_at, place::INT AS credit_position, track_id,
    credit ->> 'id' AS artist_id, credit ->> 'name' AS artist_name
FROM kept_items, unnest(credits) WITH ORDINALITY AS listed (credit, place)
UNION ALL
SELECT listener_id, played_at, 0, track_id, NULL, NULL FROM kept_items WHERE len(credits) = 0
