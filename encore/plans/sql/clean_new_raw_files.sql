WITH arrived AS (
  SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS collection_date, listener_id,
         try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS played
  FROM raw_plays
), firsts AS (
  SELECT listener_id, played, min(collection_date) AS collection_date FROM arrived a
  WHERE played IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM history h WHERE h.listener_id = a.listener_id AND h.played_at = a.played)
  GROUP BY ALL
), added AS (
  SELECT collection_date, count(*) AS n FROM firsts GROUP BY ALL
), days AS (
  SELECT collection_date, count(*) AS rows_in, count_if(played IS NULL) AS rows_rejected FROM arrived GROUP BY ALL
)
SELECT d.collection_date, rows_in, rows_rejected, coalesce(n, 0) AS plays_added,
       rows_in - rows_rejected - coalesce(n, 0) AS rows_repeated,
       (SELECT count(*) FROM history) + sum(coalesce(n, 0)) OVER (ORDER BY d.collection_date) AS clean_rows
FROM days d LEFT JOIN added a ON a.collection_date = d.collection_date
