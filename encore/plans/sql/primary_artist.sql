SELECT listener_id, collection_timestamp, position,
       json_extract_string(item, '$.track.id') AS track_id,
       json_extract_string(item, '$.track.artists[0].name') AS artist,
       json_extract_string(item, '$.track.artists[0].id') AS artist_id
FROM response_items
