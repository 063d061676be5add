-- Every path of the accepted documents that holds a value, with the type that fits all values.
-- List positions are taken out of json_tree's paths, and so are quotes around names.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
), obj AS (
  SELECT topic, "partition", "offset", value FROM rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), tree AS (
  SELECT o.topic, o."partition", o."offset", t.parent, t.key, t.type, t.fullkey FROM obj o, json_tree(o.value) t
), dup AS (
  SELECT DISTINCT topic, "partition", "offset" FROM tree
  GROUP BY topic, "partition", "offset", parent, key HAVING key IS NOT NULL AND count(*) > 1
), vals AS (
  SELECT topic, "partition", "offset", replace(regexp_replace(substr(fullkey, 3), '\[[0-9]+\]', '', 'g'), '"', '') AS path,
         CASE WHEN type = 'OBJECT' THEN 'object' WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'BOOLEAN' THEN 'boolean'
              WHEN type IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN 'integer' ELSE 'number' END AS kind
  FROM tree ANTI JOIN dup USING (topic, "partition", "offset")
  WHERE type NOT IN ('NULL', 'ARRAY') AND fullkey <> '$'
), fields AS (
  SELECT path, list_sort(list(DISTINCT kind)) AS kinds, count(DISTINCT (topic, "partition", "offset")) AS documents
  FROM vals GROUP BY path
)
SELECT path, CASE WHEN len(kinds) = 1 THEN kinds[1] WHEN kinds = ['integer', 'number'] THEN 'number'
                  WHEN list_contains(kinds, 'object') THEN 'conflict' ELSE 'string' END AS type, documents
FROM fields
