-- Per (topic, partition, key) the record with the greatest offset; deletes kept.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
  FROM record_log WHERE key IS NOT NULL
)
SELECT key, value, topic, "partition", "offset", "timestamp" FROM r WHERE rn = 1
