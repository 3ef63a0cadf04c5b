WITH checks AS (
  SELECT *,
         played_at IS NOT NULL
           AND try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) IS NULL AS bad_played_at,
         release_date IS NOT NULL
           AND NOT coalesce(regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
                            AND substr(release_date, 1, 4) <> '0000'
                            AND try_strptime(CASE length(release_date) WHEN 4 THEN release_date || '-01-01'
                                                                       WHEN 7 THEN release_date || '-01'
                                                                       ELSE release_date END, '%Y-%m-%d') IS NOT NULL,
                            false) AS bad_release_date,
         popularity IS NOT NULL AND (popularity < 0 OR popularity > 100) AS bad_popularity,
         played_hour IS NOT NULL AND NOT regexp_full_match(played_hour, '([01][0-9]|2[0-3])') AS bad_played_hour,
         played_date IS NOT NULL
           AND NOT coalesce(regexp_full_match(played_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                            AND try_strptime(played_date, '%Y-%m-%d') IS NOT NULL, false) AS bad_played_date,
         duration_ms IS NOT NULL AND duration_ms <= 0 AS bad_duration_ms
  FROM raw_plays
)
SELECT column_name, null_rows, invalid_rows FROM (
  SELECT 1 AS o, 'listener_id' AS column_name, count(*) FILTER (WHERE listener_id IS NULL) AS null_rows, 0 AS invalid_rows FROM checks
  UNION ALL SELECT 2, 'track_id', count(*) FILTER (WHERE track_id IS NULL), 0 FROM checks
  UNION ALL SELECT 3, 'name', count(*) FILTER (WHERE name IS NULL), 0 FROM checks
  UNION ALL SELECT 4, 'artist', count(*) FILTER (WHERE artist IS NULL), 0 FROM checks
  UNION ALL SELECT 5, 'played_at', count(*) FILTER (WHERE played_at IS NULL), count(*) FILTER (WHERE bad_played_at) FROM checks
  UNION ALL SELECT 6, 'album', count(*) FILTER (WHERE album IS NULL), 0 FROM checks
  UNION ALL SELECT 7, 'duration_ms', count(*) FILTER (WHERE duration_ms IS NULL), count(*) FILTER (WHERE bad_duration_ms) FROM checks
  UNION ALL SELECT 8, 'popularity', count(*) FILTER (WHERE popularity IS NULL), count(*) FILTER (WHERE bad_popularity) FROM checks
  UNION ALL SELECT 9, 'explicit', count(*) FILTER (WHERE explicit IS NULL), 0 FROM checks
  UNION ALL SELECT 10, 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), 0 FROM checks
  UNION ALL SELECT 11, 'album_id', count(*) FILTER (WHERE album_id IS NULL), 0 FROM checks
  UNION ALL SELECT 12, 'release_date', count(*) FILTER (WHERE release_date IS NULL), count(*) FILTER (WHERE bad_release_date) FROM checks
  UNION ALL SELECT 13, 'total_tracks', count(*) FILTER (WHERE total_tracks IS NULL), 0 FROM checks
  UNION ALL SELECT 14, 'played_date', count(*) FILTER (WHERE played_date IS NULL), count(*) FILTER (WHERE bad_played_date) FROM checks
  UNION ALL SELECT 15, 'played_hour', count(*) FILTER (WHERE played_hour IS NULL), count(*) FILTER (WHERE bad_played_hour) FROM checks
  UNION ALL SELECT 16, 'collection_timestamp', count(*) FILTER (WHERE collection_timestamp IS NULL), 0 FROM checks
  UNION ALL SELECT 17, 'year', count(*) FILTER (WHERE year IS NULL), 0 FROM checks
  UNION ALL SELECT 18, 'month', count(*) FILTER (WHERE month IS NULL), 0 FROM checks
  UNION ALL SELECT 19, 'day', count(*) FILTER (WHERE day IS NULL), 0 FROM checks
) ORDER BY o
