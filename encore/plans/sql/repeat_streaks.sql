SELECT listener_id, min(track_id) AS track_id, min(played_at) AS streak_start, max(played_at) AS streak_end,
       count(*) AS streak_length
FROM (SELECT *, sum(brk) OVER (PARTITION BY listener_id ORDER BY played_at ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT listener_id, track_id, played_at,
                   CASE WHEN track_id IS NULL OR lag(track_id) OVER w IS NULL OR lag(track_id) OVER w <> track_id
                        THEN 1 ELSE 0 END AS brk
            FROM clean_plays WINDOW w AS (PARTITION BY listener_id ORDER BY played_at)))
WHERE track_id IS NOT NULL
GROUP BY listener_id, run
HAVING count(*) >= 2
