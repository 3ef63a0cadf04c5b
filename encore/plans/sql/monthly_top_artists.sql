SELECT listener_id, month, CAST(rank AS INTEGER) AS rank, artist_id, plays, share
FROM (SELECT listener_id, month, artist_id, plays,
             plays / sum(plays) OVER (PARTITION BY listener_id, month) AS share,
             CASE WHEN artist_id IS NOT NULL THEN row_number() OVER (
               PARTITION BY listener_id, month, artist_id IS NULL ORDER BY plays DESC, artist_id) END AS rank
      FROM (SELECT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month, artist_id, count(*) AS plays
            FROM clean_plays GROUP BY ALL))
WHERE artist_id IS NOT NULL AND rank <= 5
