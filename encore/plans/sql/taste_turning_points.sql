WITH p AS (
  SELECT listener_id, artist_id, CAST(date_trunc('week', played_at) AS DATE) AS week FROM clean_plays WHERE artist_id IS NOT NULL
), spans AS (
  SELECT listener_id, min(week) AS first_week, max(week) AS last_week FROM p GROUP BY ALL
), mondays AS (
  SELECT listener_id, CAST(unnest(generate_series(first_week + INTERVAL 28 DAY, last_week - INTERVAL 21 DAY, INTERVAL 7 DAY)) AS DATE) AS period
  FROM spans
), sides AS (
  SELECT m.listener_id, m.period, p.artist_id, count(*) FILTER (p.week < m.period) AS b, count(*) FILTER (p.week >= m.period) AS a
  FROM mondays m JOIN p ON p.listener_id = m.listener_id AND p.week >= m.period - INTERVAL 28 DAY AND p.week < m.period + INTERVAL 28 DAY
  GROUP BY ALL
), shares AS (
  SELECT *, sum(b) OVER w AS all_b, sum(a) OVER w AS all_a FROM sides WINDOW w AS (PARTITION BY listener_id, period)
), changes AS (
  SELECT listener_id, period, sum(least(b / all_b, a / all_a)) AS overlap,
         first(artist_id ORDER BY round(a / all_a - b / all_b, 9) DESC, artist_id) FILTER (a / all_a - b / all_b > 1e-9) AS arrived,
         first(artist_id ORDER BY round(a / all_a - b / all_b, 9), artist_id) FILTER (b / all_b - a / all_a > 1e-9) AS gone
  FROM shares WHERE all_b > 0 AND all_a > 0 GROUP BY ALL
)
SELECT c.listener_id, c.period, c.overlap,
       NOT EXISTS (SELECT 1 FROM changes o WHERE o.listener_id = c.listener_id AND abs(o.period - c.period) <= 28
                   AND o.overlap < c.overlap - 1e-9) AS is_turning_point,
       c.arrived AS arrived_artist_id, c.gone AS left_artist_id
FROM changes c
