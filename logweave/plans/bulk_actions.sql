-- Bulk action and one-line body per accepted document, for index change-index.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
), obj AS (
  SELECT * FROM rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), dup AS (
  SELECT DISTINCT o.topic, o."partition", o."offset"
  FROM obj o, json_tree(o.value) t
  GROUP BY o.topic, o."partition", o."offset", t.parent, t.key
  HAVING t.key IS NOT NULL AND count(*) > 1
), ok AS (
  SELECT topic || '-' || "partition"::VARCHAR || '-' || "offset"::VARCHAR AS id, value
  FROM obj ANTI JOIN dup USING (topic, "partition", "offset")
)
SELECT id, '{"index":{"_index":"change-index","_id":"' || id || '"}}' AS action,
       replace(replace(value, chr(13), ' '), chr(10), ' ') AS body
FROM ok
