-- Latest commit per group partition; ties on time go to the greater offset.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM offset_commits
)
SELECT group_id, topic, "partition", next_offset, committed_at FROM r WHERE rn = 1
