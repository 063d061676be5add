-- Rider requests, those without a taxi in reach, and free taxis per hour and 3000 m square.
WITH r AS (SELECT DISTINCT ping_id, ts, x, y FROM rider_pings WHERE x IS NOT NULL AND y IS NOT NULL),
t AS (SELECT DISTINCT ping_id, taxi_id, ts, x, y, status FROM taxi_pings WHERE x IS NOT NULL AND y IS NOT NULL),
served AS (
  SELECT DISTINCT r.ping_id FROM r JOIN t ON t.ts BETWEEN r.ts - INTERVAL 1 HOUR AND r.ts
                                         AND abs(r.x - t.x) + abs(r.y - t.y) <= 3000
), places AS (
  SELECT ts, x, y, 1 AS request, (ping_id NOT IN (FROM served))::INT AS unserved, NULL AS taxi_id FROM r
  UNION ALL
  SELECT ts, x, y, 0, 0, taxi_id FROM t WHERE status = 'free'
)
SELECT date_trunc('hour', ts) AS hour, floor(x / 3000)::BIGINT AS square_x, floor(y / 3000)::BIGINT AS square_y,
       sum(request)::BIGINT AS requests, sum(unserved)::BIGINT AS unserved, count(DISTINCT taxi_id) AS free_taxis
FROM places GROUP BY ALL
