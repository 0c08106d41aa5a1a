-- Every element of the items of every distinct, parseable response.
SELECT response_id, listener_id, collected_at, item, item_position::INT AS item_position,
    CASE
        WHEN regexp_full_match(
            item ->> 'played_at',
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
        THEN make_timestamp(epoch_us(try_cast(item ->> 'played_at' AS TIMESTAMPTZ)))
    END AS played_at
FROM (SELECT DISTINCT * FROM poll_responses),
    unnest(json_extract(if(json_valid(payload), payload, NULL), '$.items[*]'))
        WITH ORDINALITY AS items (item, item_position)
