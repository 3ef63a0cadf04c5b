SELECT s.listener_id, s.period, s.plays, s.avg_popularity, s.explicit_share, s.avg_release_year,
       coalesce(f.new_artists, 0) AS new_artists
FROM (SELECT listener_id, CAST(date_trunc('week', played_at) AS DATE) AS period, count(*) AS plays,
             avg(popularity) AS avg_popularity, count(*) FILTER (WHERE explicit) / count(*) AS explicit_share,
             avg(year(release_date)) AS avg_release_year
      FROM clean_plays GROUP BY ALL) s
LEFT JOIN (SELECT listener_id, CAST(date_trunc('week', first_play) AS DATE) AS period, count(*) AS new_artists
           FROM (SELECT listener_id, artist_id, min(played_at) AS first_play FROM clean_plays
                 WHERE artist_id IS NOT NULL GROUP BY ALL)
           GROUP BY ALL) f
  ON f.listener_id = s.listener_id AND f.period = s.period
