WITH target AS (SELECT min(listener_id) AS id FROM play_history)
SELECT 'play_history' AS table_name,
       count(*) FILTER (WHERE listener_id = (SELECT id FROM target)) AS rows_removed,
       count(*) FILTER (WHERE listener_id IS DISTINCT FROM (SELECT id FROM target)) AS rows_left
FROM play_history
UNION ALL
SELECT 'raw_plays', count(*) FILTER (WHERE listener_id = (SELECT id FROM target)),
       count(*) FILTER (WHERE listener_id IS DISTINCT FROM (SELECT id FROM target))
FROM raw_plays
UNION ALL
SELECT 'poll_responses', count(*) FILTER (WHERE listener_id = (SELECT id FROM target)),
       count(*) FILTER (WHERE listener_id IS DISTINCT FROM (SELECT id FROM target))
FROM poll_responses
UNION ALL
SELECT 'landed_lines', count(*) FILTER (WHERE coalesce(l = (SELECT id FROM target), false)),
       count(*) FILTER (WHERE NOT coalesce(l = (SELECT id FROM target), false))
FROM (SELECT TRY_CAST(json_extract_string(CASE WHEN json_valid(line) THEN line END, '$.listener_id') AS BIGINT) AS l
      FROM landed_lines)
