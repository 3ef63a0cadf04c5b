SELECT listener_id, CAST(rank AS INTEGER) AS rank, track_id, name, artist, plays, total_ms
FROM (SELECT listener_id, track_id, min(name) AS name, min(artist) AS artist, count(*) AS plays,
             CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
             row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id) AS rank
      FROM clean_plays WHERE track_id IS NOT NULL GROUP BY listener_id, track_id)
WHERE rank <= 10
