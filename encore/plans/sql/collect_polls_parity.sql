SELECT listener_id, json_extract_string(item, '$.track.id') AS track_id,
       json_extract_string(item, '$.track.name') AS name,
       json_extract_string(item, '$.track.artists[0].name') AS artist,
       json_extract_string(item, '$.played_at') AS played_at,
       json_extract_string(item, '$.track.album.name') AS album,
       TRY_CAST(json_extract_string(item, '$.track.duration_ms') AS BIGINT) AS duration_ms,
       TRY_CAST(json_extract_string(item, '$.track.popularity') AS INTEGER) AS popularity,
       TRY_CAST(json_extract_string(item, '$.track.explicit') AS BOOLEAN) AS explicit,
       json_extract_string(item, '$.track.artists[0].id') AS artist_id,
       json_extract_string(item, '$.track.album.id') AS album_id,
       json_extract_string(item, '$.track.album.release_date') AS release_date,
       TRY_CAST(json_extract_string(item, '$.track.album.total_tracks') AS INTEGER) AS total_tracks,
       substr(json_extract_string(item, '$.played_at'), 1, 10) AS played_date,
       substr(json_extract_string(item, '$.played_at'), 12, 2) AS played_hour,
       collection_timestamp
FROM response_items i
WHERE NOT EXISTS (SELECT 1 FROM response_items bad
                  WHERE bad.listener_id = i.listener_id AND bad.collection_timestamp = i.collection_timestamp
                    AND bad.reason IS NOT NULL)
