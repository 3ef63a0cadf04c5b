SELECT listener_id, streak_start, streak_end, days, plays,
       days = max(days) OVER (PARTITION BY listener_id) AS is_longest
FROM (SELECT listener_id, min(d) AS streak_start, max(d) AS streak_end, CAST(count(*) AS INTEGER) AS days,
             CAST(sum(n) AS BIGINT) AS plays
      FROM (SELECT *, d - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY d) AS INTEGER) AS grp
            FROM (SELECT listener_id, CAST(played_at AS DATE) AS d, count(*) AS n FROM clean_plays GROUP BY ALL))
      GROUP BY listener_id, grp)
