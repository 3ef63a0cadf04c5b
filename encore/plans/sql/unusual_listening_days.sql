WITH days AS (
  SELECT listener_id, CAST(played_at AS DATE) AS played_date, count(*) AS plays FROM clean_plays GROUP BY ALL
), usual AS (
  SELECT *, median(plays) OVER (PARTITION BY listener_id, isodow(played_date)) AS usual_plays FROM days
), spreads AS (
  SELECT listener_id, greatest(median(abs(plays - usual_plays)), 1.0) AS spread FROM usual GROUP BY ALL
)
SELECT listener_id, played_date, plays, usual_plays, spread
FROM usual JOIN spreads USING (listener_id) WHERE plays - usual_plays >= 5 * spread
