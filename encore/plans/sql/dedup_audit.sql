SELECT (SELECT count(*) FROM raw_plays) AS rows_in,
       (SELECT count(*) FROM typed WHERE played_at IS NULL) AS rows_rejected,
       (SELECT count(*) FROM cleaned) AS rows_out,
       (SELECT count(*) FROM raw_plays) - (SELECT count(*) FROM typed WHERE played_at IS NULL)
         - (SELECT count(*) FROM cleaned) AS rows_removed
