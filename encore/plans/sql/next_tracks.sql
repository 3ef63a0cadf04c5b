WITH ordered AS (
  SELECT listener_id, track_id, played_at, lead(track_id) OVER w AS next_track_id,
         lead(played_at) OVER w <= played_at + to_milliseconds(coalesce(duration_ms, 0)) + INTERVAL 30 MINUTE AS same_session
  FROM clean_plays WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)
), steps AS (
  SELECT track_id, next_track_id, count(*) AS steps FROM ordered
  WHERE same_session AND track_id <> next_track_id GROUP BY ALL
), scored AS (
  SELECT track_id, next_track_id, steps,
         round(steps - sum(steps) OVER (PARTITION BY track_id) * sum(steps) OVER (PARTITION BY next_track_id) / sum(steps) OVER (), 6) AS surplus
  FROM steps
)
SELECT track_id, rank, next_track_id, steps, surplus
FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY surplus DESC, next_track_id) AS rank FROM scored WHERE surplus > 0)
WHERE rank <= 10
