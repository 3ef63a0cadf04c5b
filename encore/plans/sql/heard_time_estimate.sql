SELECT listener_id, count(*) AS plays, count_if(heard < listed) AS cut_short,
       sum(listed) / 3.6e9 AS listed_hours, sum(heard) / 3.6e9 AS heard_hours
FROM (SELECT listener_id, coalesce(duration_ms, 0) * 1000 AS listed,
             least(coalesce(duration_ms, 0) * 1000,
                   epoch_us(lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at)) - epoch_us(played_at)) AS heard
      FROM clean_plays)
GROUP BY listener_id
