WITH weekly AS (
  SELECT *, CAST(date_trunc('week', played_at - INTERVAL 6 HOUR + INTERVAL 1 DAY) AS TIMESTAMP)
            - INTERVAL 1 DAY + INTERVAL 6 HOUR AS week_start
  FROM clean_plays
), marked AS (
  SELECT *, coalesce(collection_timestamp < week_start + INTERVAL 8 DAY, false) AS in_time
  FROM weekly
  WHERE week_start + INTERVAL 8 DAY > (SELECT min(collection_timestamp) FROM clean_plays)
), artists AS (
  SELECT listener_id, week_start, artist_id AS id, count(*) AS n, count(*) FILTER (in_time) AS n_sent
  FROM marked WHERE artist_id IS NOT NULL GROUP BY ALL
), tracks AS (
  SELECT listener_id, week_start, track_id AS id, count(*) AS n, count(*) FILTER (in_time) AS n_sent
  FROM marked WHERE track_id IS NOT NULL GROUP BY ALL
)
SELECT m.listener_id, m.week_start, count(*) FILTER (in_time) AS sent_plays, count(*) AS plays,
       coalesce(sum(duration_ms) FILTER (in_time), 0) / 3600000.0 AS sent_hours,
       coalesce(sum(duration_ms), 0) / 3600000.0 AS total_hours,
       (SELECT id FROM artists a WHERE a.listener_id = m.listener_id AND a.week_start = m.week_start AND n_sent > 0
        ORDER BY n_sent DESC, id LIMIT 1) AS sent_top_artist_id,
       (SELECT id FROM artists a WHERE a.listener_id = m.listener_id AND a.week_start = m.week_start
        ORDER BY n DESC, id LIMIT 1) AS top_artist_id,
       (SELECT id FROM tracks t WHERE t.listener_id = m.listener_id AND t.week_start = m.week_start AND n_sent > 0
        ORDER BY n_sent DESC, id LIMIT 1) AS sent_top_track_id,
       (SELECT id FROM tracks t WHERE t.listener_id = m.listener_id AND t.week_start = m.week_start
        ORDER BY n DESC, id LIMIT 1) AS top_track_id
FROM marked m
GROUP BY m.listener_id, m.week_start
HAVING count(*) > count(*) FILTER (in_time)
