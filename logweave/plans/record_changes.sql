-- Each keyed record with the value of its key's previous record in log order.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM record_log WHERE key IS NOT NULL
)
SELECT key, "partition", "offset",
       lag(value) OVER (PARTITION BY key ORDER BY "timestamp", "partition", "offset") AS old_value,
       value AS new_value
FROM rec
