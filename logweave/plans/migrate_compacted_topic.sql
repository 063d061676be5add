-- Positions of consumer groups counted in records that compaction keeps.
WITH p AS (
  SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS old_offset
  FROM offset_commits GROUP BY ALL
), k AS (
  SELECT topic, "partition", key, max("offset") AS "offset" FROM record_log WHERE key IS NOT NULL GROUP BY ALL
)
SELECT group_id, topic, "partition", old_offset,
       count(*) FILTER (k."offset" < old_offset) AS new_offset,
       count(*) FILTER (k."offset" >= old_offset) AS remaining
FROM p SEMI JOIN record_log r USING (topic, "partition") LEFT JOIN k USING (topic, "partition")
GROUP BY ALL
