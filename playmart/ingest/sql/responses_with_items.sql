-- Each response that carries items, once.
SELECT DISTINCT response_id, listener_id, collected_at,
    json_array_length(if(json_valid(payload), payload, NULL), '$.items')::INT AS item_count, payload
FROM poll_responses
WHERE item_count > 0
