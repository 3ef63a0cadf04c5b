SELECT listener_id, played_at, substr(played_at, 1, 10) AS played_date FROM raw_plays
