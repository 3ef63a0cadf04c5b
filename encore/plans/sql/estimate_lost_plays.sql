WITH k AS (
  SELECT listener_id, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS poll_date,
         try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS pat,
         try_strptime(collection_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS collected
  FROM raw_plays
), polls AS (
  SELECT listener_id, poll_date, count(DISTINCT pat) AS items, min(pat) AS oldest, max(pat) AS newest, min(collected) AS polled
  FROM k WHERE pat IS NOT NULL GROUP BY ALL
), stretches AS (
  SELECT *, coalesce(items >= 50 AND oldest > lag(newest) OVER w, false) AS gap, epoch_us(polled) - epoch_us(oldest) AS seen,
         greatest(epoch_us(oldest) - epoch_us(lag(polled) OVER w), 0) AS missing
  FROM polls WINDOW w AS (PARTITION BY listener_id ORDER BY poll_date)
), sums AS (
  SELECT listener_id, count(*) FILTER (gap) AS gaps, coalesce(sum(seen) FILTER (gap), 0) / 3.6e9 AS seen_hours,
         coalesce(sum(missing) FILTER (gap), 0) / 3.6e9 AS missing_hours, sum(items - 1) FILTER (gap) AS steps
  FROM stretches GROUP BY ALL
)
SELECT listener_id, gaps, seen_hours, missing_hours,
       CASE WHEN gaps = 0 THEN 0 WHEN seen_hours > 0 THEN steps / seen_hours * missing_hours END AS lost_plays
FROM sums
