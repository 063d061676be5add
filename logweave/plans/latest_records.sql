-- Each key's last record by (timestamp, partition, offset); deleted keys dropped.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY key
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM record_log WHERE key IS NOT NULL
)
SELECT key, value, "timestamp", "partition", "offset" FROM r WHERE rn = 1 AND value IS NOT NULL
