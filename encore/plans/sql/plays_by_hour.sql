SELECT listener_id, CAST(hour(played_at) AS INTEGER) AS hour, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY listener_id) AS share
FROM clean_plays GROUP BY listener_id, hour(played_at)
