-- Co-view recommendations: score(u, c) = sum over videos v seen by u of the number of
-- distinct users who saw both v and c; top 3 unseen c by score, then video id.
WITH v AS (SELECT DISTINCT user_id, video_id FROM playback_pings),
co AS (
  SELECT a.video_id AS a, b.video_id AS b, count(*) AS coview
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.video_id <> b.video_id
  GROUP BY ALL
), s AS (
  SELECT v.user_id, co.b AS video_id, sum(co.coview) AS score
  FROM v JOIN co ON co.a = v.video_id GROUP BY ALL
), u AS (
  SELECT * FROM s ANTI JOIN v USING (user_id, video_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, video_id) AS rank FROM u
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, video_id, score FROM r WHERE rank <= 3
