-- Each user's colour from the last valid vote by (timestamp, partition, offset).
WITH f AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN rtrim(value, ',') = '' THEN NULL
              ELSE string_split(rtrim(value, ','), ',')[1] END AS "user",
         CASE WHEN rtrim(lower(value), ',') = '' THEN NULL
              ELSE string_split(rtrim(lower(value), ','), ',')[2] END AS colour
  FROM vote_log
), v AS (
  SELECT * FROM f
  WHERE value IS NOT NULL AND contains(value, ',') AND colour IN ('red', 'green', 'blue')
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "user"
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM v
)
SELECT "user", colour, "timestamp", "partition", "offset" FROM ranked WHERE rn = 1
