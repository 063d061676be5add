-- Records the audit-reader group has not read yet.
WITH raw AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT * FROM vote_log UNION ALL SELECT * FROM line_log
        UNION ALL SELECT * FROM change_log UNION ALL SELECT * FROM record_log)
), p AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY committed_at DESC, next_offset DESC) AS rn
    FROM offset_commits WHERE group_id = 'audit-reader') WHERE rn = 1
)
SELECT r.key, r.value, r.topic, r."partition", r."offset", r."timestamp"
FROM raw r LEFT JOIN p ON p.topic = r.topic AND p."partition" = r."partition"
WHERE r.topic IN (SELECT topic FROM p) AND (p.next_offset IS NULL OR r."offset" >= p.next_offset)
