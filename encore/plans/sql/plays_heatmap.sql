SELECT listener_id, weekday, hour, plays, plays = max(plays) OVER (PARTITION BY listener_id) AS is_peak
FROM (SELECT listener_id, CAST(isodow(played_at) AS INTEGER) AS weekday, CAST(hour(played_at) AS INTEGER) AS hour,
             count(*) AS plays
      FROM clean_plays GROUP BY ALL)
