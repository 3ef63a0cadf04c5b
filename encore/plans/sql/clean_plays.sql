-- The clean plays in DuckDB: raw rows typed, the earliest collected copy of
-- each (listener_id, played_at) kept, and merged into the stored history.
-- landed_new: the earliest landed copy of every play clean_plays lacks.
-- response_items: every item of every distinct landed response, with the first rule it breaks.
WITH typed AS (
  SELECT listener_id, track_id, name, artist,
         try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS played_at,
         album, duration_ms, popularity, explicit, artist_id, album_id,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
                   AND substr(release_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(CASE length(release_date) WHEN 4 THEN release_date || '-01-01'
                                                               WHEN 7 THEN release_date || '-01'
                                                               ELSE release_date END, '%Y-%m-%d') AS DATE)
         END AS release_date,
         total_tracks,
         try_strptime(collection_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS collection_timestamp
  FROM raw_plays
), kept AS (
  SELECT listener_id, track_id, name, artist, played_at, album, duration_ms, popularity, explicit,
         artist_id, album_id, release_date, total_tracks,
         CAST(played_at AS DATE) AS played_date, CAST(hour(played_at) AS INTEGER) AS played_hour,
         collection_timestamp
  FROM typed WHERE played_at IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY listener_id, played_at
    ORDER BY collection_timestamp NULLS FIRST, track_id NULLS FIRST, name NULLS FIRST, artist NULLS FIRST,
             album NULLS FIRST, duration_ms NULLS FIRST, popularity NULLS FIRST, explicit NULLS FIRST,
             artist_id NULLS FIRST, album_id NULLS FIRST, release_date NULLS FIRST, total_tracks NULLS FIRST,
             played_date NULLS FIRST, played_hour NULLS FIRST) AS rn
  FROM kept
), cleaned AS (
  SELECT listener_id, track_id, name, artist, played_at, album, duration_ms, popularity, explicit,
         artist_id, album_id, release_date, total_tracks, played_date, played_hour, collection_timestamp
  FROM ranked WHERE rn = 1
), history AS (
  SELECT listener_id, track_id, name, artist, timezone('UTC', played_at) AS played_at, album, duration_ms,
         popularity, explicit, artist_id, album_id, release_date, total_tracks, played_date, played_hour,
         timezone('UTC', collection_timestamp) AS collection_timestamp
  FROM play_history
), clean_plays AS (
  SELECT * FROM history
  UNION ALL
  SELECT c.* FROM cleaned c
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.listener_id IS NOT DISTINCT FROM c.listener_id AND h.played_at = c.played_at)
), landed AS (
  SELECT TRY_CAST(json_extract_string(j, '$.listener_id') AS BIGINT) AS listener_id,
         json_extract_string(j, '$.track_id') AS track_id, json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.artist') AS artist, json_extract_string(j, '$.played_at') AS played_at,
         json_extract_string(j, '$.album') AS album,
         TRY_CAST(json_extract_string(j, '$.duration_ms') AS BIGINT) AS duration_ms,
         TRY_CAST(json_extract_string(j, '$.popularity') AS INTEGER) AS popularity,
         TRY_CAST(json_extract_string(j, '$.explicit') AS BOOLEAN) AS explicit,
         json_extract_string(j, '$.artist_id') AS artist_id, json_extract_string(j, '$.album_id') AS album_id,
         json_extract_string(j, '$.release_date') AS release_date,
         TRY_CAST(json_extract_string(j, '$.total_tracks') AS INTEGER) AS total_tracks,
         json_extract_string(j, '$.collection_timestamp') AS collection_timestamp
  FROM (SELECT CASE WHEN json_valid(line) THEN line END AS j FROM landed_lines)
  WHERE json_type(j) = 'OBJECT'
), landed_typed AS (
  SELECT listener_id, track_id, name, artist,
         try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS played_at,
         album, duration_ms, popularity, explicit, artist_id, album_id,
         CASE WHEN regexp_full_match(release_date, '[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?')
                   AND substr(release_date, 1, 4) <> '0000'
              THEN CAST(try_strptime(CASE length(release_date) WHEN 4 THEN release_date || '-01-01'
                                                               WHEN 7 THEN release_date || '-01'
                                                               ELSE release_date END, '%Y-%m-%d') AS DATE)
         END AS release_date,
         total_tracks,
         try_strptime(collection_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS collection_timestamp
  FROM landed
), landed_ranked AS (
  SELECT listener_id, track_id, name, artist, played_at, album, duration_ms, popularity, explicit,
         artist_id, album_id, release_date, total_tracks,
         CAST(played_at AS DATE) AS played_date, CAST(hour(played_at) AS INTEGER) AS played_hour,
         collection_timestamp,
         row_number() OVER (
           PARTITION BY listener_id, played_at
           ORDER BY collection_timestamp NULLS FIRST, track_id NULLS FIRST, name NULLS FIRST, artist NULLS FIRST,
                    album NULLS FIRST, duration_ms NULLS FIRST, popularity NULLS FIRST, explicit NULLS FIRST,
                    artist_id NULLS FIRST, album_id NULLS FIRST, release_date NULLS FIRST,
                    total_tracks NULLS FIRST) AS rn
  FROM landed_typed WHERE played_at IS NOT NULL
), landed_new AS (
  SELECT listener_id, track_id, name, artist, played_at, album, duration_ms, popularity, explicit,
         artist_id, album_id, release_date, total_tracks, played_date, played_hour, collection_timestamp
  FROM landed_ranked l
  WHERE rn = 1
    AND NOT EXISTS (SELECT 1 FROM clean_plays c WHERE c.listener_id IS NOT DISTINCT FROM l.listener_id AND c.played_at = l.played_at)
), responses AS (
  SELECT DISTINCT listener_id, collection_timestamp, body FROM poll_responses
), parsed_responses AS (
  SELECT listener_id, collection_timestamp, body, json_valid(body) AS valid_json,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM responses
), response_items AS (
  SELECT listener_id, collection_timestamp, CAST(pos - 1 AS INTEGER) AS position, list[pos] AS item,
         CASE WHEN coalesce(json_type(list[pos], '$.track'), 'NULL') = 'NULL' THEN 'track_null'
              WHEN coalesce(json_type(list[pos], '$.played_at'), 'NULL') = 'NULL' THEN 'played_at_null'
              WHEN coalesce(json_type(list[pos], '$.track.artists'), 'NULL') <> 'ARRAY'
                   OR json_array_length(list[pos], '$.track.artists') = 0 THEN 'artists_empty'
              WHEN coalesce(json_type(list[pos], '$.track.album'), 'NULL') = 'NULL' THEN 'album_null'
              WHEN json_type(list[pos], '$.track.id') IS NULL OR json_type(list[pos], '$.track.name') IS NULL
                   OR json_type(list[pos], '$.track.duration_ms') IS NULL
                   OR json_type(list[pos], '$.track.popularity') IS NULL
                   OR json_type(list[pos], '$.track.explicit') IS NULL
                   OR json_type(list[pos], '$.track.artists[0].id') IS NULL
                   OR json_type(list[pos], '$.track.artists[0].name') IS NULL
                   OR json_type(list[pos], '$.track.album.id') IS NULL
                   OR json_type(list[pos], '$.track.album.name') IS NULL
                   OR json_type(list[pos], '$.track.album.release_date') IS NULL
                   OR json_type(list[pos], '$.track.album.total_tracks') IS NULL THEN 'missing_key'
         END AS reason
  FROM (SELECT listener_id, collection_timestamp, json_extract(j, '$.items[*]') AS list
        FROM parsed_responses WHERE json_type(j, '$.items') = 'ARRAY') a,
       LATERAL (SELECT unnest(range(1, len(a.list) + 1)) AS pos) b
)
