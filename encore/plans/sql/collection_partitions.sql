SELECT listener_id, played_at, collection_timestamp,
       strftime(ts, '%Y') AS year, strftime(ts, '%m') AS month, strftime(ts, '%d') AS day
FROM (SELECT *, try_strptime(collection_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ts
      FROM raw_plays)
