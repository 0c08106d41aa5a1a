-- uses: responses_with_items
SELECT polls.collected_at::DATE AS poll_date,
    CASE
        WHEN polls.payload IS NULL THEN 'null_payload' WHEN NOT json_valid(polls.payload) THEN 'bad_json'
        WHEN logged.response_id IS NULL THEN 'no_items' ELSE 'logged'
    END AS outcome,
    count(*) AS response_count, count(DISTINCT polls.listener_id) AS listener_count,
    coalesce(sum(item_count), 0)::BIGINT AS item_count
FROM (SELECT DISTINCT * FROM poll_responses) AS polls
LEFT JOIN responses_with_items AS logged ON logged.response_id = polls.response_id
GROUP BY ALL
