-- Keys that differ between the tables at the end of consecutive days with records.
WITH days AS (
  SELECT DISTINCT CAST("timestamp" AS DATE) AS day FROM record_log
), numbered AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n FROM days
), ranked AS (
  SELECT n, day, key, value, row_number() OVER (PARTITION BY day, key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM numbered JOIN record_log ON CAST("timestamp" AS DATE) <= day WHERE key IS NOT NULL
), snapshots AS (
  SELECT n, key, value FROM ranked WHERE rn = 1 AND value IS NOT NULL
), both_sides AS (
  SELECT coalesce(new.n, old.n + 1) AS n, coalesce(new.key, old.key) AS key, old.value AS old_value, new.value AS new_value
  FROM snapshots new FULL JOIN snapshots old ON old.key = new.key AND old.n + 1 = new.n
)
SELECT day, key, CASE WHEN old_value IS NULL THEN 'insert' WHEN new_value IS NULL THEN 'delete' ELSE 'update' END AS change,
       old_value, new_value
FROM both_sides JOIN numbered USING (n)
WHERE old_value IS DISTINCT FROM new_value
