-- Top-level field and JSON type counts over accepted documents.
WITH docs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
), obj AS (
  SELECT * FROM docs WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), dup AS (
  SELECT DISTINCT o.topic, o."partition", o."offset"
  FROM obj o, json_tree(o.value) t
  GROUP BY o.topic, o."partition", o."offset", t.parent, t.key
  HAVING t.key IS NOT NULL AND count(*) > 1
), ok AS (SELECT * FROM obj ANTI JOIN dup USING (topic, "partition", "offset"))
SELECT e.key AS field,
       CASE e.type WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'integer'
                   WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'other' END AS type,
       count(*) AS documents
FROM ok, json_each(ok.value) e
GROUP BY ALL
