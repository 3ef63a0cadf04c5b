WITH owned AS (
  SELECT listener_id, 'history' AS source FROM play_history
  UNION ALL SELECT listener_id, 'raw' FROM raw_plays
  UNION ALL SELECT listener_id, 'response' FROM poll_responses
  UNION ALL
  SELECT CAST(json_extract(line, '$.listener_id') AS BIGINT), 'landed'
  FROM (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM landed_lines)
  WHERE json_type(line, '$.listener_id') IN ('UBIGINT', 'BIGINT')
)
SELECT listener_id, count(*) FILTER (source = 'history') AS history_rows, count(*) FILTER (source = 'raw') AS raw_rows,
       count(*) FILTER (source = 'landed') AS landed_rows, count(*) FILTER (source = 'response') AS response_rows
FROM owned
GROUP BY listener_id
