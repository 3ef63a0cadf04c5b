SELECT h.listener_id, h.album_id, h.heard_tracks, CAST(s.total_tracks AS INTEGER) AS total_tracks,
       CASE WHEN s.total_tracks > 0 THEN h.heard_tracks / s.total_tracks END AS completion,
       CASE WHEN s.total_tracks > 0 THEN h.heard_tracks >= s.total_tracks END AS complete
FROM (SELECT listener_id, album_id, count(DISTINCT track_id) AS heard_tracks FROM clean_plays
      WHERE album_id IS NOT NULL GROUP BY ALL) h
JOIN (SELECT album_id, max(total_tracks) AS total_tracks FROM clean_plays WHERE album_id IS NOT NULL GROUP BY ALL) s
  ON s.album_id = h.album_id
