SELECT listener_id, track_id, played_at, collection_timestamp, year, month, day,
       CASE WHEN played_at IS NULL THEN 'played_at_null' ELSE 'played_at_invalid' END AS reason
FROM raw_plays
WHERE try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) IS NULL
