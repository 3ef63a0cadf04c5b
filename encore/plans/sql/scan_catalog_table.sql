SELECT * FROM raw_plays
