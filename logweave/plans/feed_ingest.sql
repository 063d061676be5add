-- Server-sent event frames: CRLF/LF/CR line ends, blank line dispatches, data
-- values joined with LF, frames without data and an unterminated last frame dropped.
WITH c AS (
  SELECT capture_id, regexp_replace(body, '\r\n?', chr(10), 'g') AS t FROM feed_capture
), lines AS (
  SELECT capture_id, string_split(t, chr(10)) AS parts FROM c
), l AS (
  SELECT capture_id, i, parts[i] AS line, len(parts) AS n
  FROM lines, range(1, len(parts) + 1) r(i)
), complete AS (
  SELECT *, sum(CASE WHEN line = '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY capture_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frame,
            sum(CASE WHEN line = '' THEN 1 ELSE 0 END)
              OVER (PARTITION BY capture_id ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS blanks_all
  FROM l WHERE i < n
), blanks AS (
  SELECT capture_id, count(*) FILTER (WHERE line = '') AS nblank FROM complete GROUP BY capture_id
), d AS (
  SELECT c.capture_id, coalesce(c.frame, 0) AS frame, c.i,
         CASE WHEN c.line = 'data' THEN ''
              ELSE regexp_replace(substr(c.line, 6), '^ ', '') END AS v
  FROM complete c JOIN blanks b USING (capture_id)
  WHERE (c.line = 'data' OR starts_with(c.line, 'data:')) AND coalesce(c.frame, 0) < b.nblank
), f AS (
  SELECT capture_id, frame, string_agg(v, chr(10) ORDER BY i) AS value FROM d GROUP BY ALL
)
SELECT capture_id, CAST(row_number() OVER (PARTITION BY capture_id ORDER BY frame) - 1 AS INTEGER) AS frame_no, value
FROM f
