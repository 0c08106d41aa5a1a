-- uses: kept_items
WITH named AS (
    SELECT credits[1] ->> 'id' AS artist_id, credits[1] ->> 'name' AS credited_name,
        trim(split_part(list_min([credit ->> 'name' FOR credit IN credits]), ',', 1), ' ') AS lead_artist
    FROM kept_items
)
SELECT *, if(trim(split_part(credited_name, ',', 1), ' ') = lead_artist, 'comma', 'order') AS reason,
    count(*) AS play_count
FROM named
WHERE artist_id != '' AND credited_name != '' AND lead_artist != trim(credited_name, ' ')
GROUP BY ALL
