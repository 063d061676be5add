-- Per-vote trace: step 0 retracts the user's previous colour, step 1 adds the new one;
-- count is the colour's running total in (timestamp, partition, offset, step) order.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM vote_log
), f AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN rtrim(value, ',') = '' THEN NULL
              ELSE string_split(rtrim(value, ','), ',')[1] END AS "user",
         CASE WHEN rtrim(lower(value), ',') = '' THEN NULL
              ELSE string_split(rtrim(lower(value), ','), ',')[2] END AS colour
  FROM rec
), v AS (
  SELECT *, lag(colour) OVER (PARTITION BY "user"
                              ORDER BY "timestamp", "partition", "offset") AS prev
  FROM f
  WHERE value IS NOT NULL AND contains(value, ',') AND colour IN ('red', 'green', 'blue')
), d AS (
  SELECT "partition", "offset", "timestamp", 0 AS step, prev AS colour, -1 AS delta
  FROM v WHERE prev IS NOT NULL
  UNION ALL
  SELECT "partition", "offset", "timestamp", 1 AS step, colour, 1 AS delta FROM v
)
SELECT "partition", "offset", step, colour,
       sum(delta) OVER (PARTITION BY colour ORDER BY "timestamp", "partition", "offset", step
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM d
