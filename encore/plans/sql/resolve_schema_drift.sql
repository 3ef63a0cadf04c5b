SELECT year, month, day, file_name, line_no,
       TRY_CAST(json_extract_string(j, '$.listener_id') AS BIGINT) AS listener_id,
       json_extract_string(j, '$.track_id') AS track_id, json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.artist') AS artist, json_extract_string(j, '$.played_at') AS played_at,
       json_extract_string(j, '$.album') AS album,
       TRY_CAST(json_extract_string(j, '$.duration_ms') AS BIGINT) AS duration_ms,
       TRY_CAST(json_extract_string(j, '$.popularity') AS INTEGER) AS popularity,
       TRY_CAST(json_extract_string(j, '$.explicit') AS BOOLEAN) AS explicit,
       json_extract_string(j, '$.artist_id') AS artist_id, json_extract_string(j, '$.album_id') AS album_id,
       json_extract_string(j, '$.release_date') AS release_date,
       TRY_CAST(json_extract_string(j, '$.total_tracks') AS INTEGER) AS total_tracks,
       json_extract_string(j, '$.played_date') AS played_date,
       json_extract_string(j, '$.played_hour') AS played_hour,
       json_extract_string(j, '$.collection_timestamp') AS collection_timestamp
FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM landed_lines)
WHERE json_type(j) = 'OBJECT'
