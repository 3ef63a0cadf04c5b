SELECT * FROM clean_plays
UNION ALL
SELECT * FROM landed_new
