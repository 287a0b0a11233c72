-- Cells outside all zones with at least 10 and 1 in 3,000 of the drop-offs there, joined with their neighbours.
WITH RECURSIVE edges AS (
  SELECT zone, ring[i] AS a, ring[i % len(ring) + 1] AS b
  FROM (SELECT zone, ring, unnest(generate_series(1, len(ring))) AS i FROM zones WHERE len(ring) >= 3)
), points AS (
  SELECT row_number() OVER () AS n, taxi_type, dropoff_ts, dropoff_lon AS x, dropoff_lat AS y
  FROM trips WHERE isfinite(dropoff_lon) AND isfinite(dropoff_lat)
), inside AS (
  SELECT DISTINCT n FROM (SELECT n, zone FROM points JOIN edges
    ON y > least(a.lat, b.lat) AND y <= greatest(a.lat, b.lat) AND x <= greatest(a.lon, b.lon)
   AND (a.lon = b.lon OR x <= (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) + a.lon)
  GROUP BY ALL HAVING count(*) % 2 = 1)
), outside AS (SELECT * FROM points ANTI JOIN inside USING (n)), known AS (
  SELECT * FROM outside WHERE taxi_type IN ('yellow', 'green')
), busy AS (
  SELECT CAST(floor(x * 1000) AS BIGINT) AS cx, CAST(floor(y * 1000) AS BIGINT) AS cy, count(*) AS trips
  FROM known GROUP BY ALL HAVING count(*) >= 10 AND count(*) * 3000 >= (SELECT count(*) FROM known)
), reach AS (
  SELECT cx, cy, cx AS tx, cy AS ty FROM busy
  UNION
  SELECT r.cx, r.cy, b.cx, b.cy FROM reach r JOIN busy b ON abs(r.tx - b.cx) <= 1 AND abs(r.ty - b.cy) <= 1
), named AS (
  SELECT r.cx, r.cy, min({'less': -b.trips, 'cx': b.cx, 'cy': b.cy}) AS most
  FROM reach r JOIN busy b ON r.tx = b.cx AND r.ty = b.cy GROUP BY ALL
)
SELECT most.cx AS cell_x, most.cy AS cell_y, count(*) AS cells, CAST(sum(trips) AS BIGINT) AS trips
FROM named JOIN busy USING (cx, cy) GROUP BY most
