SELECT b.listener_id, b.plays, coalesce(a.unique_artists, 0) AS unique_artists, b.unique_tracks,
       b.unique_tracks / b.plays AS track_variety, a.artist_entropy, a.artist_concentration
FROM (SELECT listener_id, count(*) AS plays, count(DISTINCT track_id) AS unique_tracks FROM clean_plays GROUP BY ALL) b
LEFT JOIN (SELECT listener_id, count(*) AS unique_artists, -sum(p * log2(p)) AS artist_entropy,
                  sum(p * p) AS artist_concentration
           FROM (SELECT listener_id, c / sum(c) OVER (PARTITION BY listener_id) AS p
                 FROM (SELECT listener_id, artist_id, count(*) AS c FROM clean_plays
                       WHERE artist_id IS NOT NULL GROUP BY ALL))
           GROUP BY listener_id) a
  ON a.listener_id = b.listener_id
