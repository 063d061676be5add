-- Console listing line per record; nulls print as null.
SELECT "partition", "offset",
       'Key: ' || coalesce(key, 'null') || ', Value: ' || coalesce(value, 'null') ||
       ', Partitions: ' || "partition"::VARCHAR || ', offset: ' || "offset"::VARCHAR AS line
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM record_log)
