SELECT listener_id, CAST(rank AS INTEGER) AS rank, album_id, album, plays, unique_tracks, total_ms
FROM (SELECT listener_id, album_id, min(album) AS album, count(*) AS plays,
             count(DISTINCT track_id) AS unique_tracks,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
             row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, album_id) AS rank
      FROM clean_plays WHERE album_id IS NOT NULL GROUP BY listener_id, album_id)
WHERE rank <= 10
