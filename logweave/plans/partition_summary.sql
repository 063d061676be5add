-- Per topic partition: records, offset range, holes, copies, time range, late records.
WITH raw AS (
  SELECT * FROM vote_log UNION ALL SELECT * FROM line_log
  UNION ALL SELECT * FROM change_log UNION ALL SELECT * FROM record_log
), rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM raw
), m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM rec
), h AS (
  SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset,
         max("offset") AS last_offset, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
         count(*) FILTER (WHERE ahead > "timestamp") AS late
  FROM m GROUP BY ALL
), c AS (SELECT topic, "partition", count(*) AS n FROM raw GROUP BY ALL)
SELECT h.topic, h."partition", records, first_offset, last_offset,
       last_offset - first_offset + 1 - records AS missing, c.n - records AS copies,
       first_ts, last_ts, late
FROM h JOIN c USING (topic, "partition")
