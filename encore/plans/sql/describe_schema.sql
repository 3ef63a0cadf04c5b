SELECT CAST(position AS INTEGER) AS position, column_name, data_type
FROM (VALUES (1, 'listener_id', 'bigint'), (2, 'track_id', 'string'), (3, 'name', 'string'),
             (4, 'artist', 'string'), (5, 'played_at', 'timestamp'), (6, 'album', 'string'),
             (7, 'duration_ms', 'bigint'), (8, 'popularity', 'int'), (9, 'explicit', 'boolean'),
             (10, 'artist_id', 'string'), (11, 'album_id', 'string'), (12, 'release_date', 'date'),
             (13, 'total_tracks', 'int'), (14, 'played_date', 'date'), (15, 'played_hour', 'int'),
             (16, 'collection_timestamp', 'timestamp')) AS t(position, column_name, data_type)
