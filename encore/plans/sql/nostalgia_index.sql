SELECT listener_id, count(*) AS dated_plays, avg(age) AS avg_age_years,
       count(*) FILTER (WHERE age < 1) / count(*) AS new_release_share, min(release_date) AS oldest_release
FROM (SELECT *, (CAST(played_at AS DATE) - release_date) / 365.25 AS age FROM clean_plays
      WHERE release_date IS NOT NULL)
GROUP BY listener_id
