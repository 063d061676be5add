-- Records whose timestamp is below the greatest timestamp at lower offsets of the partition.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp"
  FROM (SELECT * FROM vote_log UNION ALL SELECT * FROM line_log
        UNION ALL SELECT * FROM change_log UNION ALL SELECT * FROM record_log)
), m AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM rec
)
SELECT topic, "partition", "offset", "timestamp", epoch_us(ahead) - epoch_us("timestamp") AS behind_us
FROM m WHERE ahead > "timestamp"
