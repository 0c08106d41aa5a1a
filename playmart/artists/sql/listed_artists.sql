-- The stored dimension with its genres as text.
SELECT * REPLACE (if(genres IS NULL, NULL, coalesce(array_to_string(genres, '|'), '')) AS genres) FROM artists
