-- Per (user, video) the ping with the greatest (seq, ping_id) among pings with a position.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, video_id ORDER BY seq DESC, ping_id DESC) AS rn
  FROM playback_pings WHERE position_s IS NOT NULL
)
SELECT user_id, video_id, position_s, seq, ts FROM r WHERE rn = 1
