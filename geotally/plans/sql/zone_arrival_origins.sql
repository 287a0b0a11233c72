-- Hourly trips per drop-off zone and pickup zone; null for pickups outside every zone.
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
), rides AS (
    SELECT row_number() OVER () AS ride, dropoff_ts, dropoff_lon, dropoff_lat, pickup_lon, pickup_lat FROM trips
    WHERE taxi_type IN ('yellow', 'green') AND dropoff_ts IS NOT NULL
), ended AS (
    SELECT t.ride, t.dropoff_ts, z.zone FROM rides t, zone_edges z
    WHERE coalesce(len(list_filter(z.edges, lambda e: t.dropoff_lat > least(e.y1, e.y2) AND t.dropoff_lat <= greatest(e.y1, e.y2)
        AND t.dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR t.dropoff_lon <= (t.dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)
), begun AS (
    SELECT t.ride, z.zone FROM rides t, zone_edges z
    WHERE coalesce(len(list_filter(z.edges, lambda e: t.pickup_lat > least(e.y1, e.y2) AND t.pickup_lat <= greatest(e.y1, e.y2)
        AND t.pickup_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR t.pickup_lon <= (t.pickup_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)
)
SELECT to_timestamp(floor(epoch(dropoff_ts) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(dropoff_ts) / 3600) * 3600 + 3600) AS window_end,
       e.zone AS dropoff_zone, b.zone AS pickup_zone, count(*) AS trips
FROM ended e LEFT JOIN begun b USING (ride)
GROUP BY 1, 2, 3, 4
