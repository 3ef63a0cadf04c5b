WITH k AS (
  SELECT listener_id, try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS pat,
         make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS poll_date
  FROM raw_plays
), polls AS (
  SELECT listener_id, poll_date, count(DISTINCT pat) AS items, min(pat) AS oldest_play, max(pat) AS newest_play
  FROM k WHERE pat IS NOT NULL GROUP BY ALL
), firsts AS (
  SELECT listener_id, poll_date, count(*) AS new_plays
  FROM (SELECT listener_id, pat, min(poll_date) AS poll_date FROM k WHERE pat IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT p.listener_id, p.poll_date, p.items, coalesce(f.new_plays, 0) AS new_plays, p.oldest_play,
       lag(p.poll_date) OVER w AS previous_poll,
       coalesce(p.items >= 50 AND p.oldest_play > lag(p.newest_play) OVER w, false) AS gap
FROM polls p LEFT JOIN firsts f ON f.listener_id = p.listener_id AND f.poll_date = p.poll_date
WINDOW w AS (PARTITION BY p.listener_id ORDER BY p.poll_date)
