-- Full Unicode lower-casing: İ becomes i + U+0307 and a word-final σ becomes ς.
-- Word counts over distinct records; see tokenize_lines for the split.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '(\pL)σ(\PL|$)', '\1ς\2', 'g') AS v
  FROM line_log WHERE value IS NOT NULL
), t AS (
  SELECT CASE WHEN v = '' THEN [''] WHEN rtrim(v, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(v, ' '), ' ') END AS toks
  FROM rec
)
SELECT word, count(*) AS count FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
