WITH observed AS (
  SELECT track_id, name, artist, artist_id, album, album_id, duration_ms, explicit, collection_timestamp FROM typed
  UNION ALL
  SELECT track_id, name, artist, artist_id, album, album_id, duration_ms, explicit, collection_timestamp FROM history
), daily AS (
  SELECT *, CAST(collection_timestamp AS DATE) AS valid_from,
         row_number() OVER (PARTITION BY track_id, CAST(collection_timestamp AS DATE)
                            ORDER BY collection_timestamp DESC, name NULLS FIRST, artist NULLS FIRST, artist_id NULLS FIRST,
                                     album NULLS FIRST, album_id NULLS FIRST, duration_ms NULLS FIRST, explicit NULLS FIRST) AS k
  FROM observed WHERE track_id IS NOT NULL AND collection_timestamp IS NOT NULL
), described AS (
  SELECT *, {'name': name, 'artist': artist, 'artist_id': artist_id, 'album': album, 'album_id': album_id,
             'duration_ms': duration_ms, 'explicit': explicit} AS description
  FROM daily WHERE k = 1
), changes AS (
  SELECT *, lag(description) OVER (PARTITION BY track_id ORDER BY valid_from) AS before FROM described
)
SELECT track_id, row_number() OVER v AS version, name, artist, artist_id, album, album_id, duration_ms, explicit, valid_from,
       lead(valid_from) OVER v AS valid_to, lead(valid_from) OVER v IS NULL AS is_current
FROM changes WHERE before IS DISTINCT FROM description
WINDOW v AS (PARTITION BY track_id ORDER BY valid_from)
