-- Distinct viewers per minute of each video, and viewers whose last ping lies in that minute.
WITH p AS (
  SELECT DISTINCT ON (ping_id) ping_id, user_id, video_id, seq, CAST(floor(position_s / 60) AS BIGINT) AS minute
  FROM playback_pings WHERE position_s >= 0 AND isfinite(position_s)
), last AS (
  SELECT video_id, minute FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY seq DESC, ping_id DESC) AS rn FROM p) WHERE rn = 1
), stops AS (
  SELECT video_id, minute, count(*) AS stopped FROM last GROUP BY ALL
), viewers AS (
  SELECT video_id, minute, count(DISTINCT user_id) AS viewers FROM p GROUP BY ALL
)
SELECT video_id, minute, viewers, coalesce(stopped, 0) AS stopped FROM viewers LEFT JOIN stops USING (video_id, minute)
