-- The plays with their lead artist, which is null if they name none.
SELECT *, trim(split_part(nullif(artist_names, ''), ',', 1), ' ') AS lead_artist FROM plays
