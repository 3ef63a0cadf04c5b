SELECT r.listener_id, r.played_at,
       CASE WHEN h.listener_id IS NULL THEN 'only_raw' ELSE 'differs' END AS status, r.track_id
FROM cleaned r
LEFT JOIN history h ON h.listener_id = r.listener_id AND h.played_at = r.played_at
WHERE r.played_at <= (SELECT max(played_at) FROM history)
  AND (h.listener_id IS NULL
       OR r.track_id IS DISTINCT FROM h.track_id OR r.name IS DISTINCT FROM h.name
       OR r.artist IS DISTINCT FROM h.artist OR r.album IS DISTINCT FROM h.album
       OR r.duration_ms IS DISTINCT FROM h.duration_ms OR r.explicit IS DISTINCT FROM h.explicit
       OR r.artist_id IS DISTINCT FROM h.artist_id OR r.album_id IS DISTINCT FROM h.album_id
       OR r.release_date IS DISTINCT FROM h.release_date OR r.total_tracks IS DISTINCT FROM h.total_tracks
       OR r.played_date IS DISTINCT FROM h.played_date OR r.played_hour IS DISTINCT FROM h.played_hour)
