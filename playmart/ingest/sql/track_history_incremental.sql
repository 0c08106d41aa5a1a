-- uses: newly_loaded_plays
SELECT * FROM plays ANTI JOIN newly_loaded_plays USING (listener_id, played_at)
UNION ALL BY NAME
SELECT * FROM newly_loaded_plays
