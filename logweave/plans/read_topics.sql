-- All four logs, one row per (topic, partition, offset).
SELECT DISTINCT ON (topic, "partition", "offset") key, value, topic, "partition", "offset", "timestamp"
FROM (SELECT * FROM vote_log UNION ALL SELECT * FROM line_log
      UNION ALL SELECT * FROM change_log UNION ALL SELECT * FROM record_log)
