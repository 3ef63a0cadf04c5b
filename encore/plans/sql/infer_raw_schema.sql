WITH o AS (
  SELECT j FROM (SELECT CASE WHEN json_valid(line) THEN line END AS j FROM landed_lines)
  WHERE json_type(j) = 'OBJECT'
), kinds AS (
  SELECT k AS column_name, json_type(j, '$."' || k || '"') AS kind
  FROM (SELECT j, unnest(json_keys(j)) AS k FROM o)
), stats AS (
  SELECT column_name,
         count(*) FILTER (WHERE kind <> 'NULL') AS nn,
         count(*) FILTER (WHERE kind = 'VARCHAR') AS s,
         count(*) FILTER (WHERE kind = 'BOOLEAN') AS b,
         count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT')) AS i,
         count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n
  FROM kinds GROUP BY column_name
)
SELECT column_name,
       CASE WHEN s > 0 OR nn = 0 THEN 'string' WHEN b = nn THEN 'boolean' WHEN i = nn THEN 'bigint'
            WHEN n = nn THEN 'double' ELSE 'string' END AS data_type
FROM stats WHERE column_name NOT IN ('year', 'month', 'day')
UNION ALL
SELECT * FROM (VALUES ('year', 'string'), ('month', 'string'), ('day', 'string')) AS t(column_name, data_type)
