SELECT track_id, collection_date, observations, min_popularity, max_popularity,
       CAST(max_popularity - lag(max_popularity) OVER (PARTITION BY track_id ORDER BY collection_date) AS INTEGER) AS change
FROM (SELECT track_id, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS collection_date,
             count(*) AS observations, min(popularity) AS min_popularity, max(popularity) AS max_popularity
      FROM raw_plays WHERE track_id IS NOT NULL AND popularity IS NOT NULL GROUP BY ALL)
