WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
windows AS (
    SELECT doc_id, place, substring(digits, 2 * place + 1, 100) AS following
    FROM (SELECT *, unnest(range(length(digits) // 2)) AS place FROM texts)
),
judged AS (
    SELECT *, length(following) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY following) AS repeated
    FROM windows
),
covered AS (
    SELECT doc_id, place, left(following, 2) AS byte,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
),
marked AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id,
       count(place) AS n_bytes,
       count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
