SELECT a.listener_id, a.period, a.artist_id, a.plays, a.share, a.share - coalesce(p.share, 0) AS share_change
FROM (SELECT listener_id, period, artist_id, plays, plays / sum(plays) OVER (PARTITION BY listener_id, period) AS share
      FROM (SELECT listener_id, CAST(date_trunc('week', played_at) AS DATE) AS period, artist_id, count(*) AS plays
            FROM clean_plays GROUP BY ALL)) a
LEFT JOIN (SELECT listener_id, period, artist_id, plays / sum(plays) OVER (PARTITION BY listener_id, period) AS share
           FROM (SELECT listener_id, CAST(date_trunc('week', played_at) AS DATE) AS period, artist_id, count(*) AS plays
                 FROM clean_plays GROUP BY ALL)) p
  ON p.listener_id = a.listener_id AND p.artist_id = a.artist_id AND p.period = a.period - 7
WHERE a.artist_id IS NOT NULL
