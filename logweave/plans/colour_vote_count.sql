-- Users per current colour; colours that had valid votes but no current users show 0.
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
), cur AS (
  SELECT *, row_number() OVER (PARTITION BY "user"
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM v
)
SELECT s.colour, count(c."user") AS count
FROM (SELECT DISTINCT colour FROM v) s
LEFT JOIN (SELECT * FROM cur WHERE rn = 1) c ON c.colour = s.colour
GROUP BY s.colour
