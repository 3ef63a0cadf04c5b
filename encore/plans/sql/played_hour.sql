SELECT listener_id, played_at, substr(played_at, 12, 2) AS played_hour FROM raw_plays
