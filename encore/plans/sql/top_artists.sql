SELECT listener_id, CAST(rank AS INTEGER) AS rank, artist_id, artist, plays, total_ms
FROM (SELECT listener_id, artist_id, min(artist) AS artist, count(*) AS plays,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
             row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_id) AS rank
      FROM clean_plays WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id)
WHERE rank <= 10
