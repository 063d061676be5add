-- Top 3 co-view recommendations from pings before 10 March 2025, per rank, and how many of
-- them the same viewer watched from then on.
WITH v AS (SELECT DISTINCT user_id, video_id FROM playback_pings WHERE ts < TIMESTAMPTZ '2025-03-10 00:00:00+00'),
later AS (SELECT DISTINCT user_id, video_id FROM playback_pings WHERE ts >= TIMESTAMPTZ '2025-03-10 00:00:00+00'),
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
SELECT CAST(rank AS INTEGER) AS rank, count(*) AS recommended, count(later.user_id) AS hits
FROM r LEFT JOIN later USING (user_id, video_id) WHERE rank <= 3 GROUP BY rank
