SELECT listener_id, collection_timestamp, position, reason IS NULL AS valid, reason,
       bool_and(reason IS NULL) OVER (PARTITION BY listener_id, collection_timestamp) AS response_valid
FROM response_items
