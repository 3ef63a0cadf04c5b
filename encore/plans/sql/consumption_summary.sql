SELECT listener_id, false AS is_total, count(*) AS plays, coalesce(sum(duration_ms), 0) / 3600000.0 AS total_hours,
       count(DISTINCT artist_id) AS unique_artists, count(DISTINCT track_id) AS unique_tracks,
       count(DISTINCT album_id) AS unique_albums, count(DISTINCT CAST(played_at AS DATE)) AS active_days
FROM clean_plays GROUP BY listener_id
UNION ALL
SELECT NULL, true, count(*), coalesce(sum(duration_ms), 0) / 3600000.0, count(DISTINCT artist_id),
       count(DISTINCT track_id), count(DISTINCT album_id), count(DISTINCT CAST(played_at AS DATE))
FROM clean_plays
