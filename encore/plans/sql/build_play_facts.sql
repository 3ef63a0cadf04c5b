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
), versions AS (
  SELECT *, CAST(row_number() OVER v AS INTEGER) AS version, lead(valid_from) OVER v AS valid_to
  FROM changes WHERE before IS DISTINCT FROM description
  WINDOW v AS (PARTITION BY track_id ORDER BY valid_from)
)
SELECT p.listener_id, p.played_at, p.track_id, v.version,
       CASE WHEN v.version IS NULL THEN p.name ELSE v.name END AS name,
       CASE WHEN v.version IS NULL THEN p.artist ELSE v.artist END AS artist,
       CASE WHEN v.version IS NULL THEN p.artist_id ELSE v.artist_id END AS artist_id,
       CASE WHEN v.version IS NULL THEN p.album_id ELSE v.album_id END AS album_id,
       p.duration_ms, c.name AS current_name
FROM clean_plays p
LEFT JOIN versions v ON v.track_id = p.track_id
  AND (v.version = 1 OR v.valid_from <= CAST(p.played_at AS DATE))
  AND (v.valid_to IS NULL OR v.valid_to > CAST(p.played_at AS DATE))
LEFT JOIN versions c ON c.track_id = p.track_id AND c.valid_to IS NULL
