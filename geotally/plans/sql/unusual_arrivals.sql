-- Intervals above the 95th percentile of their zone, weekday and hour, from a table of all intervals.
WITH edges AS (
  SELECT zone, ring[i] AS a, ring[i % len(ring) + 1] AS b
  FROM (SELECT zone, ring, unnest(generate_series(1, len(ring))) AS i FROM zones WHERE len(ring) >= 3)
), points AS (
  SELECT row_number() OVER () AS n, CAST(dropoff_ts AS TIMESTAMP) AS ts, dropoff_lon AS x, dropoff_lat AS y
  FROM trips WHERE taxi_type IN ('yellow', 'green') AND CAST(dropoff_ts AS TIMESTAMP) >= '2015-11-01' AND CAST(dropoff_ts AS TIMESTAMP) < '2015-12-01'
), arrived AS (
  SELECT n, ts, zone FROM points JOIN edges
    ON y > least(a.lat, b.lat) AND y <= greatest(a.lat, b.lat) AND x <= greatest(a.lon, b.lon)
   AND (a.lon = b.lon OR x <= (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) + a.lon)
  GROUP BY ALL HAVING count(*) % 2 = 1
), slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2015-11-01', TIMESTAMP '2015-11-30 23:50:00', INTERVAL 10 MINUTE)) AS slot
), counted AS (
  SELECT zone, time_bucket(INTERVAL 10 MINUTE, ts) AS slot, count(*) AS arrivals FROM arrived GROUP BY ALL
), every AS (
  SELECT z.zone, slot, coalesce(arrivals, 0) AS arrivals FROM slots CROSS JOIN zones z LEFT JOIN counted c USING (zone, slot)
), usual AS (
  SELECT zone, isodow(slot) AS d, hour(slot) AS h, CAST(quantile_disc(arrivals, 0.95) AS BIGINT) AS usual_max FROM every GROUP BY ALL
)
SELECT zone, slot AT TIME ZONE 'UTC' AS window_start, (slot + INTERVAL 10 MINUTE) AT TIME ZONE 'UTC' AS window_end, arrivals, usual_max
FROM every JOIN usual USING (zone) WHERE isodow(slot) = d AND hour(slot) = h AND arrivals > usual_max AND arrivals >= 10
