-- Per group, topic it has commits for, and partition of that topic in the logs.
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset"
  FROM (SELECT topic, "partition", "offset" FROM vote_log UNION ALL
        SELECT topic, "partition", "offset" FROM line_log UNION ALL
        SELECT topic, "partition", "offset" FROM change_log UNION ALL
        SELECT topic, "partition", "offset" FROM record_log)
), parts AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM rec GROUP BY ALL
), p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM offset_commits) WHERE rn = 1
), g AS (SELECT DISTINCT group_id, topic FROM offset_commits)
SELECT g.group_id, g.topic, parts."partition", p.next_offset, parts.end_offset,
       (SELECT count(*) FROM rec WHERE rec.topic = g.topic AND rec."partition" = parts."partition"
          AND (p.next_offset IS NULL OR rec."offset" >= p.next_offset)) AS lag
FROM g JOIN parts ON parts.topic = g.topic
LEFT JOIN p ON p.group_id = g.group_id AND p.topic = g.topic AND p."partition" = parts."partition"
