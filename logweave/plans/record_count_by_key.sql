-- Distinct records per key, skipping null keys and null values.
SELECT key, count(*) AS count
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM record_log
      WHERE key IS NOT NULL AND value IS NOT NULL)
GROUP BY key
