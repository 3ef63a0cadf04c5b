SELECT 'raw' AS table_name, (SELECT count(*) FROM raw_plays) AS row_count, 'year,month,day' AS partition_columns
UNION ALL
SELECT 'clean', (SELECT count(*) FROM play_history), ''
