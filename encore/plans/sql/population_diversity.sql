WITH scoped AS (
  SELECT CAST(date_trunc('month', played_at) AS DATE) AS month, false AS is_total, artist_id, track_id FROM clean_plays
  UNION ALL SELECT NULL, true, artist_id, track_id FROM clean_plays
), artists AS (
  SELECT month, is_total, artist_id, count(*) AS c FROM scoped WHERE artist_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT month, is_total, c, sum(c) OVER (PARTITION BY month, is_total) AS total,
         sum(c) OVER (PARTITION BY month, is_total ORDER BY c DESC, artist_id ROWS UNBOUNDED PRECEDING) AS running,
         row_number() OVER (PARTITION BY month, is_total ORDER BY c DESC, artist_id) AS k
  FROM artists
), variety AS (
  SELECT month, is_total, -sum(c / total * log2(c / total)) AS artist_entropy, sum((c / total) * (c / total)) AS artist_concentration,
         min(k) FILTER (WHERE 2 * running >= total) AS artists_for_half
  FROM ranked GROUP BY ALL
)
SELECT s.month, s.is_total, s.plays, s.unique_artists, s.unique_tracks, v.artist_entropy, v.artist_concentration, v.artists_for_half
FROM (SELECT month, is_total, count(*) AS plays, count(DISTINCT artist_id) AS unique_artists, count(DISTINCT track_id) AS unique_tracks
      FROM scoped GROUP BY ALL) s
LEFT JOIN variety v ON v.month IS NOT DISTINCT FROM s.month AND v.is_total = s.is_total
