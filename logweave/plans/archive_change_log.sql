-- Typed change events from accepted documents; missing or mistyped fields are null.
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
  SELECT "partition", "offset",
    CASE WHEN json_type(value, '$.event_id') = 'VARCHAR' THEN value ->> '$.event_id' END AS event_id,
    CASE WHEN json_type(value, '$.kind') = 'VARCHAR' THEN value ->> '$.kind' END AS kind,
    CASE WHEN json_type(value, '$.site') = 'VARCHAR' THEN value ->> '$.site' END AS site,
    CASE WHEN json_type(value, '$.page') = 'VARCHAR' THEN value ->> '$.page' END AS page,
    CASE WHEN json_type(value, '$.ns') IN ('UBIGINT', 'BIGINT') THEN (value ->> '$.ns')::BIGINT END AS ns,
    CASE WHEN json_type(value, '$.actor') = 'VARCHAR' THEN value ->> '$.actor' END AS actor,
    CASE WHEN json_type(value, '$.automated') = 'BOOLEAN' THEN (value ->> '$.automated')::BOOLEAN END AS automated,
    CASE WHEN json_type(value, '$.at') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN make_timestamp(((value ->> '$.at')::DECIMAL(38, 6) * 1000000)::BIGINT) END AS "at",
    CASE WHEN json_type(value, '$.size.old') IN ('UBIGINT', 'BIGINT') THEN (value ->> '$.size.old')::BIGINT END AS size_old,
    CASE WHEN json_type(value, '$.size.new') IN ('UBIGINT', 'BIGINT') THEN (value ->> '$.size.new')::BIGINT END AS size_new,
    CASE WHEN json_type(value, '$.summary') = 'VARCHAR' THEN value ->> '$.summary' END AS summary,
    CASE WHEN json_type(value, '$.tags') = 'ARRAY'
              AND list_bool_and(list_transform(json_extract(value, '$.tags[*]'), lambda x: json_type(x) = 'VARCHAR'))
                  IS NOT FALSE
         THEN list_transform(json_extract(value, '$.tags[*]'), lambda x: x ->> '$') END AS tags
  FROM ok
)
SELECT *, CAST("at" AS DATE) AS day FROM t
