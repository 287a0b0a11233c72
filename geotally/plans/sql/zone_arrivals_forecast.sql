-- Real and expected hourly arrivals of the last week of November, from the weeks before it.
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
  SELECT unnest(generate_series(TIMESTAMP '2015-11-01', TIMESTAMP '2015-11-30 23:00:00', INTERVAL 1 HOUR)) AS slot
), every AS (
  SELECT z.zone, slot, isodow(slot) AS d, hour(slot) AS h, slot < '2015-11-24' AS past, coalesce(arrivals, 0) AS arrivals
  FROM slots CROSS JOIN zones z
  LEFT JOIN (SELECT zone, date_trunc('hour', ts) AS slot, count(*) AS arrivals FROM arrived GROUP BY ALL) USING (zone, slot)
), weekly AS (
  SELECT zone, d, h, sum(arrivals) AS seen, count(*) AS number FROM every WHERE past GROUP BY ALL
), daily AS (SELECT zone, h, avg(arrivals) AS usual FROM every WHERE past GROUP BY ALL)
SELECT zone, slot AT TIME ZONE 'UTC' AS window_start, (slot + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end, arrivals,
       (seen + 6.0::DOUBLE * usual) / (number + 6.0::DOUBLE) AS expected_arrivals
FROM every JOIN weekly USING (zone, d, h) JOIN daily USING (zone, h) WHERE NOT past
