SELECT listener_id, min(played_at) AS session_start,
       arg_max_null(played_at + to_milliseconds(coalesce(duration_ms, 0)), played_at) AS session_end,
       count(*) AS plays, count(DISTINCT track_id) AS unique_tracks,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS total_ms
FROM (SELECT *, sum(brk) OVER (PARTITION BY listener_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT listener_id, track_id, played_at, duration_ms,
                   CASE WHEN lag(played_at) OVER w IS NULL
                          OR played_at > lag(played_at) OVER w + to_milliseconds(coalesce(lag(duration_ms) OVER w, 0))
                                         + INTERVAL 30 MINUTE
                        THEN 1 ELSE 0 END AS brk
            FROM clean_plays WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)))
GROUP BY listener_id, session
