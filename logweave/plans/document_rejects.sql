-- Records that are not indexable, with the first failing rule.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
), dup AS (
  SELECT DISTINCT o.topic, o."partition", o."offset"
  FROM (SELECT * FROM rec WHERE value IS NOT NULL AND json_valid(value)
          AND json_type(value) = 'OBJECT') o, json_tree(o.value) t
  GROUP BY o.topic, o."partition", o."offset", t.parent, t.key
  HAVING t.key IS NOT NULL AND count(*) > 1
), r AS (
  SELECT rec."partition", rec."offset", rec.value,
         CASE WHEN rec.value IS NULL THEN 'null_value'
              WHEN NOT json_valid(rec.value) THEN 'not_json'
              WHEN json_type(rec.value) <> 'OBJECT' THEN 'not_object'
              WHEN dup."offset" IS NOT NULL THEN 'duplicate_key' END AS reason
  FROM rec LEFT JOIN dup USING (topic, "partition", "offset")
)
SELECT * FROM r WHERE reason IS NOT NULL
