-- Vote records the colour count drops, with the first failing rule.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM vote_log
), f AS (
  SELECT "partition", "offset", value,
         CASE WHEN rtrim(lower(value), ',') = '' THEN NULL
              ELSE string_split(rtrim(lower(value), ','), ',')[2] END AS colour
  FROM rec
), r AS (
  SELECT "partition", "offset", value,
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN NOT contains(value, ',') THEN 'no_comma'
              WHEN colour IS NULL OR colour = '' THEN 'missing_colour'
              WHEN colour NOT IN ('red', 'green', 'blue') THEN 'unknown_colour'
         END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL
