-- The next pickup in its zone for every arrival, by an as-of join.
WITH edges AS (
  SELECT zone, ring[i] AS a, ring[i % len(ring) + 1] AS b
  FROM (SELECT zone, ring, unnest(generate_series(1, len(ring))) AS i FROM zones WHERE len(ring) >= 3)
), known AS (
  SELECT row_number() OVER () AS n, * FROM trips WHERE taxi_type IN ('yellow', 'green')
), events AS (
  SELECT n, false AS pickup, taxi_type, dropoff_ts AS ts, dropoff_lon AS x, dropoff_lat AS y FROM known WHERE dropoff_ts IS NOT NULL
  UNION ALL
  SELECT n, true, taxi_type, pickup_ts, pickup_lon, pickup_lat FROM known WHERE pickup_ts IS NOT NULL
), placed AS (
  SELECT n, pickup, taxi_type, ts, zone FROM events JOIN edges
    ON y > least(a.lat, b.lat) AND y <= greatest(a.lat, b.lat) AND x <= greatest(a.lon, b.lon)
   AND (a.lon = b.lon OR x <= (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) + a.lon)
  GROUP BY ALL HAVING count(*) % 2 = 1
), pickups AS (SELECT DISTINCT zone, ts FROM placed WHERE pickup)
SELECT e.zone, taxi_type, e.ts AS dropoff_ts, p.ts AS next_pickup_ts,
       (epoch_us(p.ts) - epoch_us(e.ts)) / 1000000 AS wait_seconds
FROM (SELECT * FROM placed WHERE NOT pickup) e ASOF LEFT JOIN pickups p ON e.zone = p.zone AND e.ts <= p.ts
