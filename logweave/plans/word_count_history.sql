-- Full Unicode lower-casing: İ becomes i + U+0307 and a word-final σ becomes ς.
-- Running count per word in (timestamp, partition, offset, pos) order.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", "timestamp",
         regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS v
  FROM line_log WHERE value IS NOT NULL
), t AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS toks
  FROM rec
), tok AS (
  SELECT "partition", "offset", "timestamp", i - 1 AS pos, toks[i] AS word
  FROM t, range(1, len(toks) + 1) r(i)
)
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tok
