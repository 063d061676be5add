-- Nearest taxi ping within 3000 m (Manhattan) seen in the hour up to the rider ping.
WITH r AS (SELECT DISTINCT * FROM rider_pings WHERE x IS NOT NULL AND y IS NOT NULL),
t AS (SELECT DISTINCT ping_id, taxi_id, ts, x, y FROM taxi_pings WHERE x IS NOT NULL AND y IS NOT NULL),
c AS (
  SELECT r.ping_id, r.rider_id, t.taxi_id, abs(r.x - t.x) + abs(r.y - t.y) AS distance_m
  FROM r JOIN t ON t.ts BETWEEN r.ts - INTERVAL 1 HOUR AND r.ts
             AND abs(r.x - t.x) + abs(r.y - t.y) <= 3000
), b AS (
  SELECT *, row_number() OVER (PARTITION BY ping_id ORDER BY distance_m, taxi_id) AS rn FROM c
)
SELECT ping_id AS rider_ping_id, rider_id, taxi_id, distance_m,
       300 + floor(distance_m * 150 / 1000)::BIGINT AS cents
FROM b WHERE rn = 1
