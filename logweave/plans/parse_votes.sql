-- Valid votes: value has a comma and its second comma field (of the lower-cased
-- value, trailing empty fields dropped) is red, green or blue; user is the first
-- field of the original value.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM vote_log
), f AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN rtrim(value, ',') = '' THEN NULL
              ELSE string_split(rtrim(value, ','), ',')[1] END AS "user",
         CASE WHEN rtrim(lower(value), ',') = '' THEN NULL
              ELSE string_split(rtrim(lower(value), ','), ',')[2] END AS colour,
         value
  FROM rec
)
SELECT "partition", "offset", "timestamp", "user", colour
FROM f
WHERE value IS NOT NULL AND contains(value, ',') AND colour IN ('red', 'green', 'blue')
