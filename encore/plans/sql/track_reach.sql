SELECT CAST(rank AS INTEGER) AS rank, track_id, name, listeners, plays
FROM (SELECT track_id, min(name) AS name, count(DISTINCT listener_id) AS listeners, count(*) AS plays,
             row_number() OVER (ORDER BY count(DISTINCT listener_id) DESC, count(*) DESC, track_id) AS rank
      FROM clean_plays WHERE track_id IS NOT NULL GROUP BY track_id)
WHERE rank <= 100
