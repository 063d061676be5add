-- Records and value bytes per topic, partition and UTC hour, each record once.
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") *
  FROM (SELECT * FROM vote_log UNION ALL SELECT * FROM line_log
        UNION ALL SELECT * FROM change_log UNION ALL SELECT * FROM record_log)
)
SELECT topic, "partition", date_trunc('hour', "timestamp") AS hour_start, count(*) AS records,
       coalesce(sum(octet_length(encode(value))), 0) AS value_bytes
FROM rec GROUP BY ALL
