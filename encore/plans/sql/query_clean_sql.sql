SELECT listener_id, CAST(date_trunc('month', played_at) AS DATE) AS month, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS DOUBLE) / 3600000 AS total_hours
FROM clean_plays
WHERE played_at >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY listener_id, CAST(date_trunc('month', played_at) AS DATE)
