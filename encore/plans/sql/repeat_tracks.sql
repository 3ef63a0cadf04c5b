SELECT listener_id, track_id, min(name) AS name, CAST(sum(n) AS BIGINT) AS plays, count(*) AS active_days,
       max(n) AS max_plays_in_day, min(first_played) AS first_played, max(last_played) AS last_played
FROM (SELECT listener_id, track_id, CAST(played_at AS DATE) AS d, count(*) AS n, min(name) AS name,
             min(played_at) AS first_played, max(played_at) AS last_played
      FROM clean_plays WHERE track_id IS NOT NULL GROUP BY ALL)
GROUP BY listener_id, track_id
HAVING sum(n) >= 3
