SELECT listener_id, CAST(played_at AS DATE) AS played_date, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms, count(DISTINCT track_id) AS unique_tracks
FROM clean_plays GROUP BY listener_id, CAST(played_at AS DATE)
