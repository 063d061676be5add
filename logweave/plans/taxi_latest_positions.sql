-- Each taxi's ping with the greatest ts, ties to the greater ping id.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY ts DESC, ping_id DESC) AS rn
  FROM taxi_pings WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT taxi_id, ts, x, y, status FROM r WHERE rn = 1
