SELECT CAST(rank AS INTEGER) AS rank, artist_id, artist, plays, listeners, total_ms
FROM (SELECT artist_id, min(artist) AS artist, count(*) AS plays, count(DISTINCT listener_id) AS listeners,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
             row_number() OVER (ORDER BY count(*) DESC, artist_id) AS rank
      FROM clean_plays WHERE artist_id IS NOT NULL GROUP BY artist_id)
WHERE rank <= 10
