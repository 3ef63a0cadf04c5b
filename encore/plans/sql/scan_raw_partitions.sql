SELECT * FROM raw_plays
WHERE make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))
      BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
