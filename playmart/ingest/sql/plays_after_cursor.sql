-- uses: response_items, resume_cursors
WITH later AS (
    SELECT * FROM response_items LEFT JOIN resume_cursors USING (listener_id)
    WHERE played_at IS NOT NULL AND (after_ms IS NULL OR epoch_us(played_at) > after_ms::HUGEINT * 1000)
    QUALIFY row_number() OVER (
        PARTITION BY listener_id, played_at ORDER BY collected_at DESC, response_id DESC, item_position) = 1
)
SELECT listener_id,
    (row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC))::INT AS position,
    played_at, item ->> '$.track.id' AS track_id
FROM later
QUALIFY position <= 20
