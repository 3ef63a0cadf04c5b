SELECT p.listener_id, p.collection_timestamp,
       CASE WHEN p.valid_json THEN CAST(CASE WHEN json_type(p.j, '$.items') = 'ARRAY'
                                              THEN json_array_length(p.j, '$.items') ELSE 0 END AS INTEGER) END AS n_items,
       CASE WHEN NOT p.valid_json OR coalesce(bad.n, 0) > 0 THEN 'malformed'
            WHEN CASE WHEN json_type(p.j, '$.items') = 'ARRAY' THEN json_array_length(p.j, '$.items') ELSE 0 END = 0
              THEN 'empty'
            ELSE 'ok' END AS status
FROM parsed_responses p
LEFT JOIN (SELECT listener_id, collection_timestamp, count(*) AS n FROM response_items WHERE reason IS NOT NULL
           GROUP BY ALL) bad
  ON bad.listener_id = p.listener_id AND bad.collection_timestamp = p.collection_timestamp
