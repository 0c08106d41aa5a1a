-- uses: listening_totals_windows
SELECT *, (row_number() OVER (PARTITION BY listener_id ORDER BY window_key))::INT AS position
FROM listening_totals_windows
