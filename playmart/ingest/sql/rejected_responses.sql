SELECT DISTINCT response_id, listener_id, collected_at, payload,
    if(payload IS NULL, 'null_payload', 'bad_json') AS reason
FROM poll_responses
WHERE payload IS NULL OR NOT json_valid(payload)
