-- Events and net bytes per UTC hour and kind over typed change events with a time.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM change_log
), obj AS (
  SELECT * FROM rec WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
), dup AS (
  SELECT DISTINCT o.topic, o."partition", o."offset"
  FROM obj o, json_tree(o.value) t
  GROUP BY o.topic, o."partition", o."offset", t.parent, t.key
  HAVING t.key IS NOT NULL AND count(*) > 1
), ok AS (SELECT * FROM obj ANTI JOIN dup USING (topic, "partition", "offset")),
t AS (
  SELECT
    CASE WHEN json_type(value, '$.kind') = 'VARCHAR' THEN value ->> '$.kind' END AS kind,
    CASE WHEN json_type(value, '$.at') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN make_timestamp(((value ->> '$.at')::DECIMAL(38, 6) * 1000000)::BIGINT) END AS "at",
    CASE WHEN json_type(value, '$.size.old') IN ('UBIGINT', 'BIGINT') THEN (value ->> '$.size.old')::BIGINT END AS size_old,
    CASE WHEN json_type(value, '$.size.new') IN ('UBIGINT', 'BIGINT') THEN (value ->> '$.size.new')::BIGINT END AS size_new
  FROM ok
)
SELECT date_trunc('hour', "at") AS window_start, date_trunc('hour', "at") + INTERVAL 1 HOUR AS window_end,
       kind, count(*) AS events, coalesce(sum(size_new - size_old), 0) AS net_bytes
FROM t WHERE "at" IS NOT NULL
GROUP BY ALL
