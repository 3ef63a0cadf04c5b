SELECT m.*, m.total_hours - coalesce(p.total_hours, 0) AS hours_change
FROM (SELECT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month, count(*) AS plays,
             coalesce(sum(duration_ms), 0) / 3600000.0 AS total_hours,
             count(DISTINCT artist_id) AS unique_artists, count(DISTINCT track_id) AS unique_tracks,
             count(DISTINCT CAST(played_at AS DATE)) AS active_days
      FROM clean_plays GROUP BY ALL) m
LEFT JOIN (SELECT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month,
                  coalesce(sum(duration_ms), 0) / 3600000.0 AS total_hours
           FROM clean_plays GROUP BY ALL) p
  ON p.listener_id = m.listener_id AND p.month = m.month - INTERVAL 1 MONTH
