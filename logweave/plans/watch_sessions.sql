-- Viewing sessions: a ping over 30 minutes after the one before it, for the same user and
-- video, starts a new one.
WITH p AS (SELECT DISTINCT ON (ping_id) * FROM playback_pings),
s AS (
  SELECT *, ts - lag(ts) OVER (PARTITION BY user_id, video_id ORDER BY ts, ping_id) > INTERVAL 30 MINUTE AS starts FROM p
), n AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id, video_id ORDER BY ts, ping_id
                                                 ROWS UNBOUNDED PRECEDING) AS session FROM s
)
SELECT user_id, video_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS pings,
       max(position_s) FILTER (WHERE NOT isnan(position_s)) AS furthest_s
FROM n GROUP BY user_id, video_id, session
