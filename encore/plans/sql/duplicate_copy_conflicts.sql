SELECT listener_id, pat AS played_at, count(*) AS copies, count(DISTINCT collection_timestamp) AS distinct_collections,
       count(DISTINCT popularity) AS popularity_values,
       count(DISTINCT (track_id, name, artist, album, duration_ms, popularity, explicit, artist_id, album_id,
                       release_date, total_tracks, played_date, played_hour)) > 1 AS conflict
FROM (SELECT *, try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS pat FROM raw_plays)
WHERE pat IS NOT NULL
GROUP BY listener_id, pat
HAVING count(*) >= 2
