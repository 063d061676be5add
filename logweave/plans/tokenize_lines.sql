-- Full Unicode lower-casing: İ becomes i + U+0307 and a word-final σ becomes ς.
-- Positioned lower-case tokens: split on U+0020, trailing empty tokens dropped,
-- '' gives one empty token, spaces only give none.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS v
  FROM line_log WHERE value IS NOT NULL
), t AS (
  SELECT "partition", "offset",
         CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS toks
  FROM rec
)
SELECT "partition", "offset", CAST(i - 1 AS INTEGER) AS pos, toks[i] AS word
FROM t, range(1, len(toks) + 1) r(i)
