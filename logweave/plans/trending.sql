-- Top 3 posts by activity (post itself, distinct comments, distinct likes) per two-day
-- window starting at every UTC midnight.
WITH items AS (
  SELECT post_id, ts FROM posts
  UNION ALL SELECT post_id, ts FROM (SELECT DISTINCT comment_id, post_id, ts FROM post_comments)
  UNION ALL SELECT post_id, ts FROM (SELECT DISTINCT like_id, post_id, ts FROM post_likes)
), known AS (
  SELECT * FROM items WHERE post_id IN (SELECT post_id FROM posts)
), w AS (
  SELECT date_trunc('day', ts) - INTERVAL (d) DAY AS window_start, post_id
  FROM known, (VALUES (0), (1)) days(d)
), c AS (
  SELECT window_start, window_start + INTERVAL 2 DAY AS window_end, post_id, count(*) AS activity
  FROM w GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY activity DESC, post_id) AS rank FROM c
)
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, post_id, activity FROM r WHERE rank <= 3
