WITH slots AS (
  SELECT unnest(generate_series(TIMESTAMP '2015-11-01', TIMESTAMP '2015-11-30 23:50:00', INTERVAL 10 MINUTE)) AS slot
), edges AS (
  SELECT zone, ring[i] AS a, ring[i % len(ring) + 1] AS b
  FROM (SELECT zone, ring, unnest(generate_series(1, len(ring))) AS i FROM zones
        WHERE zone IN ('meridian_tower', 'quayside_center'))
), points AS (
  SELECT row_number() OVER () AS n, CAST(dropoff_ts AS TIMESTAMP) AS ts, dropoff_lon AS x, dropoff_lat AS y
  FROM trips WHERE taxi_type IN ('yellow', 'green')
), arrived AS (
  SELECT n, ts, zone FROM points JOIN edges
    ON y > least(a.lat, b.lat) AND y <= greatest(a.lat, b.lat) AND x <= greatest(a.lon, b.lon)
   AND (a.lon = b.lon OR x <= (y - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) + a.lon)
  GROUP BY ALL HAVING count(*) % 2 = 1
), counted AS (
  SELECT zone, time_bucket(INTERVAL 10 MINUTE, ts) AS slot, count(*) AS arrivals FROM arrived GROUP BY ALL
)
SELECT z.zone, CAST(isodow(slot) AS INTEGER) AS weekday, strftime(slot, '%H:%M') AS time_of_day,
       count(*) AS intervals, CAST(coalesce(sum(arrivals), 0) AS BIGINT) AS arrivals,
       coalesce(sum(arrivals), 0) / count(*) AS mean_arrivals
FROM slots CROSS JOIN (SELECT DISTINCT zone FROM edges) z LEFT JOIN counted USING (zone, slot)
GROUP BY ALL
