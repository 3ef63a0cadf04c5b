SELECT f.listener_id, f.artist_id, f.first_played, f.first_track_id,
       count(*) FILTER (WHERE p.played_at < f.first_played + INTERVAL 30 DAY) AS plays_first_30_days,
       count(*) AS total_plays
FROM (SELECT listener_id, artist_id, min(played_at) AS first_played, arg_min_null(track_id, played_at) AS first_track_id
      FROM clean_plays WHERE artist_id IS NOT NULL GROUP BY ALL) f
JOIN clean_plays p ON p.listener_id = f.listener_id AND p.artist_id = f.artist_id
GROUP BY f.listener_id, f.artist_id, f.first_played, f.first_track_id
