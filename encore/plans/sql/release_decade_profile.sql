SELECT listener_id, decade, count(*) AS plays, count(DISTINCT track_id) AS unique_tracks,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM (SELECT *, CAST(floor(year(release_date) / 10) * 10 AS INTEGER) AS decade FROM clean_plays)
GROUP BY listener_id, decade
