SELECT page_id, payload_bytes, payload_digest,
       if(revisit, 'revisit', 'response') AS record_type,
       if(revisit, first_id, NULL) AS refers_to,
       'ok' AS status
FROM (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id,
           payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisit
    FROM pages
)
