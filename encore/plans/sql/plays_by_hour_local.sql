SELECT listener_id, weekday, hour, count(*) AS plays,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM (SELECT listener_id,
             CAST(isodow(timezone('America/Bogota', played_at AT TIME ZONE 'UTC')) AS INTEGER) AS weekday,
             CAST(hour(timezone('America/Bogota', played_at AT TIME ZONE 'UTC')) AS INTEGER) AS hour
      FROM clean_plays)
GROUP BY listener_id, weekday, hour
