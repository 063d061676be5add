-- Distinct likes and comments per post in posts; zero when none.
SELECT p.post_id,
       (SELECT count(DISTINCT like_id) FROM post_likes l WHERE l.post_id = p.post_id) AS likes,
       (SELECT count(DISTINCT comment_id) FROM post_comments c WHERE c.post_id = p.post_id) AS comments
FROM posts p
