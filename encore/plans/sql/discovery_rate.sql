SELECT s.listener_id, s.period, s.plays, coalesce(f.first_listens, 0) AS first_listens,
       coalesce(f.first_listens, 0) / s.plays AS new_track_share
FROM (SELECT listener_id, CAST(date_trunc('week', played_at) AS DATE) AS period, count(*) AS plays
      FROM clean_plays GROUP BY ALL) s
LEFT JOIN (SELECT listener_id, CAST(date_trunc('week', first_play) AS DATE) AS period, count(*) AS first_listens
           FROM (SELECT listener_id, track_id, min(played_at) AS first_play FROM clean_plays
                 WHERE track_id IS NOT NULL GROUP BY ALL)
           GROUP BY ALL) f
  ON f.listener_id = s.listener_id AND f.period = s.period
