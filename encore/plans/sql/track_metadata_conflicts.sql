SELECT track_id,
       count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names,
       count(DISTINCT artist_id) + max(CASE WHEN artist_id IS NULL THEN 1 ELSE 0 END) AS artist_ids,
       count(DISTINCT album_id) + max(CASE WHEN album_id IS NULL THEN 1 ELSE 0 END) AS album_ids,
       count(DISTINCT duration_ms) + max(CASE WHEN duration_ms IS NULL THEN 1 ELSE 0 END) AS durations,
       count(DISTINCT explicit) + max(CASE WHEN explicit IS NULL THEN 1 ELSE 0 END) AS explicit_values
FROM raw_plays WHERE track_id IS NOT NULL
GROUP BY track_id
HAVING greatest(names, artist_ids, album_ids, durations, explicit_values) > 1
