-- Ten-minute arrivals for every zone, zeros kept for windows with any arrival.
WITH zone_edges AS (
    SELECT zone, label,
           CASE WHEN len(ring) >= 3 THEN list_filter(
               list_transform(range(1, len(ring) + 1), lambda i: {
                   'x1': ring[i].lon::DOUBLE, 'y1': ring[i].lat::DOUBLE,
                   'x2': ring[(i % len(ring)) + 1].lon::DOUBLE, 'y2': ring[(i % len(ring)) + 1].lat::DOUBLE}),
               lambda e: e.x1 IS NOT NULL AND e.y1 IS NOT NULL AND e.x2 IS NOT NULL AND e.y2 IS NOT NULL
                         AND e.y1 <> e.y2)
           ELSE [] END AS edges
    FROM zones
), arrivals AS (
    SELECT taxi_type, dropoff_ts, dropoff_lon, dropoff_lat FROM trips
    WHERE taxi_type IN ('yellow', 'green') AND dropoff_ts IS NOT NULL
),
windows AS (SELECT DISTINCT to_timestamp(floor(epoch(dropoff_ts) / 600) * 600) AS window_start, to_timestamp(floor(epoch(dropoff_ts) / 600) * 600 + 600) AS window_end FROM arrivals),
hits AS (
    SELECT to_timestamp(floor(epoch(dropoff_ts) / 600) * 600) AS window_start, z.zone, count(*) AS n
    FROM arrivals a, zone_edges z
    WHERE coalesce(len(list_filter(z.edges, lambda e: a.dropoff_lat > least(e.y1, e.y2) AND a.dropoff_lat <= greatest(e.y1, e.y2)
        AND a.dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR a.dropoff_lon <= (a.dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)
    GROUP BY 1, 2
)
SELECT w.window_start, w.window_end, z.zone, coalesce(h.n, 0) AS arrivals
FROM windows w CROSS JOIN zones z
LEFT JOIN hits h ON h.window_start = w.window_start AND h.zone = z.zone
