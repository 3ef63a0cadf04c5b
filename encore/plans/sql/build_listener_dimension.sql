SELECT coalesce(p.listener_id, r.listener_id) AS listener_id, p.first_played, p.last_played,
       coalesce(p.plays, 0) AS plays, coalesce(r.raw_polls, 0) AS raw_polls, r.last_collected,
       coalesce(r.full_polls, 0) AS full_polls
FROM (SELECT listener_id, min(played_at) AS first_played, max(played_at) AS last_played, count(*) AS plays
      FROM clean_plays GROUP BY ALL) p
FULL OUTER JOIN (
  SELECT listener_id, count(*) AS raw_polls, max(last_ct) AS last_collected,
         count(*) FILTER (WHERE items >= 50) AS full_polls
  FROM (SELECT listener_id, year, month, day, count(DISTINCT played_at) AS items,
               max(try_strptime(collection_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])) AS last_ct
        FROM raw_plays GROUP BY ALL)
  GROUP BY listener_id) r
  ON r.listener_id = p.listener_id
