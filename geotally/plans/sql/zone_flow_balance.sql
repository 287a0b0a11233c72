-- Pickups and drop-offs per zone and hour, and their difference.
WITH zone_edges AS (
    SELECT zone,
           CASE WHEN len(ring) >= 3 THEN list_filter(
               list_transform(range(1, len(ring) + 1), lambda i: {
                   'x1': ring[i].lon::DOUBLE, 'y1': ring[i].lat::DOUBLE,
                   'x2': ring[(i % len(ring)) + 1].lon::DOUBLE, 'y2': ring[(i % len(ring)) + 1].lat::DOUBLE}),
               lambda e: e.x1 IS NOT NULL AND e.y1 IS NOT NULL AND e.x2 IS NOT NULL AND e.y2 IS NOT NULL
                         AND e.y1 <> e.y2)
           ELSE [] END AS edges
    FROM zones
), events AS (
    SELECT pickup_ts AS ts, pickup_lon AS lon, pickup_lat AS lat, 1 AS begun FROM trips WHERE taxi_type IN ('yellow', 'green')
    UNION ALL
    SELECT dropoff_ts, dropoff_lon, dropoff_lat, 0 FROM trips WHERE taxi_type IN ('yellow', 'green')
)
SELECT z.zone, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(ts) / 3600) * 3600 + 3600) AS window_end,
       sum(begun)::BIGINT AS pickups, sum(1 - begun)::BIGINT AS dropoffs, sum(2 * begun - 1)::BIGINT AS balance
FROM events t, zone_edges z
WHERE ts IS NOT NULL
  AND coalesce(len(list_filter(z.edges, lambda e: t.lat > least(e.y1, e.y2) AND t.lat <= greatest(e.y1, e.y2)
        AND t.lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR t.lon <= (t.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)
GROUP BY 1, 2, 3
