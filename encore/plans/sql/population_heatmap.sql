SELECT weekday, hour, plays, listeners, plays = max(plays) OVER () AS is_peak
FROM (SELECT CAST(isodow(played_at) AS INTEGER) AS weekday, CAST(hour(played_at) AS INTEGER) AS hour,
             count(*) AS plays, count(DISTINCT listener_id) AS listeners
      FROM clean_plays GROUP BY ALL)
