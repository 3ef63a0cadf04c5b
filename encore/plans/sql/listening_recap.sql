WITH local_plays AS (
  SELECT *, CAST(t AS DATE) AS d, hour(t) AS h, month(t) AS m
  FROM (SELECT listener_id, artist_id, track_id, duration_ms, timezone('Europe/Madrid', played_at AT TIME ZONE 'UTC') AS t
                 FROM clean_plays) WHERE year(t) = 2025
), artists AS (
  SELECT listener_id, artist_id, row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, artist_id) AS k
  FROM local_plays WHERE artist_id IS NOT NULL GROUP BY listener_id, artist_id
), tracks AS (
  SELECT listener_id, track_id, row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id) AS k
  FROM local_plays WHERE track_id IS NOT NULL GROUP BY listener_id, track_id
), days AS (
  SELECT listener_id, d, row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, d) AS k
  FROM local_plays GROUP BY listener_id, d
), hours AS (
  SELECT listener_id, h, row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, h) AS k
  FROM local_plays GROUP BY listener_id, h
), repeats AS (
  SELECT listener_id, track_id, count(*) AS n, row_number() OVER (PARTITION BY listener_id ORDER BY count(*) DESC, track_id) AS k
  FROM local_plays WHERE track_id IS NOT NULL GROUP BY listener_id, track_id, d
), months AS (
  SELECT listener_id, artist_id,
         row_number() OVER (PARTITION BY listener_id, m ORDER BY count(*) DESC, artist_id) AS k
  FROM local_plays WHERE artist_id IS NOT NULL GROUP BY listener_id, m, artist_id
)
SELECT p.listener_id, p.plays, p.total_hours, p.unique_artists, a.artist_id AS top_artist_id, t.track_id AS top_track_id,
       d.d AS busiest_day, h.h AS peak_hour, r.track_id AS repeat_track_id, r.n AS repeat_plays,
       (SELECT count(DISTINCT artist_id) FROM months m WHERE m.listener_id = p.listener_id AND m.k = 1) AS leading_artists
FROM (SELECT listener_id, count(*) AS plays, coalesce(sum(duration_ms), 0) / 3600000 AS total_hours,
             count(DISTINCT artist_id) AS unique_artists FROM local_plays GROUP BY listener_id) p
LEFT JOIN artists a ON a.listener_id = p.listener_id AND a.k = 1
LEFT JOIN tracks t ON t.listener_id = p.listener_id AND t.k = 1
LEFT JOIN days d ON d.listener_id = p.listener_id AND d.k = 1
LEFT JOIN hours h ON h.listener_id = p.listener_id AND h.k = 1
LEFT JOIN repeats r ON r.listener_id = p.listener_id AND r.k = 1
