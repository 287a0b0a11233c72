-- Surge alerts at the two office buildings over the archive.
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
), counts AS (
    SELECT z.zone, coalesce(z.label, z.zone) AS display, floor(epoch(a.dropoff_ts) / 600) AS k, count(*) AS arrivals
    FROM arrivals a, zone_edges z
    WHERE z.zone IN ('meridian_tower', 'quayside_center') AND coalesce(len(list_filter(z.edges, lambda e: a.dropoff_lat > least(e.y1, e.y2) AND a.dropoff_lat <= greatest(e.y1, e.y2)
        AND a.dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR a.dropoff_lon <= (a.dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)
    GROUP BY 1, 2, 3
),
with_prev AS (
    SELECT c.zone, c.display, to_timestamp(c.k * 600) AS window_start, to_timestamp(c.k * 600 + 600) AS window_end,
           c.arrivals, coalesce(p.arrivals, 0) AS prev_count
    FROM counts c LEFT JOIN counts p ON p.zone = c.zone AND p.k = c.k - 1
)
SELECT zone, window_end, prev_count, arrivals,
       printf('The number of arrivals to %s has doubled from %d to %d at %s', display, prev_count, arrivals,
              strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS message
FROM with_prev WHERE arrivals >= 2 * prev_count AND arrivals >= 10
