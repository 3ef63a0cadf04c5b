WITH weekly AS (
  SELECT *, CAST(date_trunc('week', played_at - INTERVAL 6 HOUR + INTERVAL 1 DAY) AS TIMESTAMP)
            - INTERVAL 1 DAY + INTERVAL 6 HOUR AS week_start
  FROM clean_plays
)
SELECT w.listener_id, w.week_start, count(*) AS plays, coalesce(sum(duration_ms), 0) / 3600000.0 AS total_hours,
       count(DISTINCT artist_id) AS unique_artists,
       (SELECT artist_id FROM weekly x WHERE x.listener_id = w.listener_id AND x.week_start = w.week_start
          AND artist_id IS NOT NULL GROUP BY artist_id ORDER BY count(*) DESC, artist_id LIMIT 1) AS top_artist_id,
       (SELECT track_id FROM weekly x WHERE x.listener_id = w.listener_id AND x.week_start = w.week_start
          AND track_id IS NOT NULL GROUP BY track_id ORDER BY count(*) DESC, track_id LIMIT 1) AS top_track_id
FROM weekly w
GROUP BY w.listener_id, w.week_start
