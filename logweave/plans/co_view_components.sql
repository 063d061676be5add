-- Videos linked when at least 2 distinct users viewed both; component = least video id.
WITH RECURSIVE v AS (SELECT DISTINCT user_id, video_id FROM playback_pings),
e AS (
  SELECT a.video_id AS a, b.video_id AS b
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.video_id <> b.video_id
  GROUP BY ALL HAVING count(*) >= 2
), reach(src, dst) AS (
  SELECT a, a FROM e
  UNION
  SELECT reach.src, e.b FROM reach JOIN e ON e.a = reach.dst
)
SELECT src AS video_id, min(dst) AS component FROM reach GROUP BY src
