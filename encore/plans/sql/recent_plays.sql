SELECT listener_id, CAST(rank AS INTEGER) AS rank, played_at, track_id, name, artist
FROM (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY played_at DESC) AS rank
      FROM clean_plays WHERE played_at < TIMESTAMP '2025-11-30 06:00:00')
WHERE rank <= 50
