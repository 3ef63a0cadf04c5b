SELECT listener_id, collection_timestamp, position, json_extract_string(item, '$.played_at') AS played_at,
       json_extract_string(item, '$.track.id') AS track_id,
       CASE WHEN json_type(item, '$.track.artists') = 'ARRAY'
            THEN CAST(json_array_length(item, '$.track.artists') AS INTEGER) END AS n_artists
FROM response_items
