-- Accepted change records: one JSON object, no key twice at any depth; id is
-- topic-partition-offset.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
), obj AS (
  SELECT * FROM rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), dup AS (
  SELECT DISTINCT o.topic, o."partition", o."offset"
  FROM obj o, json_tree(o.value) t
  GROUP BY o.topic, o."partition", o."offset", t.parent, t.key
  HAVING t.key IS NOT NULL AND count(*) > 1
)
SELECT topic || '-' || "partition"::VARCHAR || '-' || "offset"::VARCHAR AS id, value AS source
FROM obj ANTI JOIN dup USING (topic, "partition", "offset")
