SELECT CAST(first_collected AS DATE) AS collection_date, count(*) AS plays,
       CAST(max(floor((epoch_us(first_collected) - epoch_us(pat)) / 86400000000.0)) AS INTEGER) AS lag_days_max,
       count(*) FILTER (WHERE epoch_us(first_collected) - epoch_us(pat) > 7 * 86400000000) AS over_7_days,
       count(*) FILTER (WHERE date_trunc('month', pat) <> date_trunc('month', first_collected)) AS crosses_month
FROM (SELECT listener_id, pat, min(ct) AS first_collected
      FROM (SELECT listener_id, try_strptime(played_at, ['%Y-%m-%dT%H:%M:%S.%gZ', '%Y-%m-%dT%H:%M:%SZ']) AS pat,
                   try_strptime(collection_timestamp, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS ct
            FROM raw_plays)
      WHERE pat IS NOT NULL GROUP BY ALL)
WHERE first_collected IS NOT NULL
GROUP BY ALL
