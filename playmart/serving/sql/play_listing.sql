-- uses: response_items
SELECT response_id, item_position, listener_id,
    coalesce(strftime(played_at, '%Y-%m-%d %H:%M:%S UTC'), item ->> 'played_at', '') AS played_at_text,
    coalesce(item ->> '$.track.name', 'Unknown Title') AS title,
    coalesce(array_to_string(item ->> '$.track.artists[*].name', ', '), '') AS artists,
    coalesce(item ->> '$.track.album.name', 'Unknown Album') AS album,
    coalesce(item ->> '$.track.external_urls.web', 'N/A') AS url
FROM response_items
