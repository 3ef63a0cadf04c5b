SELECT track_id,
       arg_max_null(name, (collection_timestamp, played_at, -listener_id)) AS name,
       arg_max_null(artist_id, (collection_timestamp, played_at, -listener_id)) AS artist_id,
       arg_max_null(album_id, (collection_timestamp, played_at, -listener_id)) AS album_id,
       arg_max_null(duration_ms, (collection_timestamp, played_at, -listener_id)) AS duration_ms,
       arg_max_null(explicit, (collection_timestamp, played_at, -listener_id)) AS explicit,
       arg_max_null(popularity, (collection_timestamp, played_at, -listener_id)) AS popularity,
       min(played_at) AS first_played, max(played_at) AS last_played, count(*) AS plays,
       count(DISTINCT listener_id) AS listeners
FROM clean_plays WHERE track_id IS NOT NULL
GROUP BY track_id
