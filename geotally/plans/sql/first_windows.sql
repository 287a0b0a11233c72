-- The hundred earliest windows of the office-building arrival table.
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
m AS (SELECT edges AS m_edges FROM zone_edges WHERE zone = 'meridian_tower'),
q AS (SELECT edges AS q_edges FROM zone_edges WHERE zone = 'quayside_center'),
pairs AS (
    SELECT to_timestamp(floor(epoch(dropoff_ts) / 600) * 600) AS window_start, to_timestamp(floor(epoch(dropoff_ts) / 600) * 600 + 600) AS window_end,
           count(*) FILTER (WHERE coalesce(len(list_filter(m_edges, lambda e: dropoff_lat > least(e.y1, e.y2) AND dropoff_lat <= greatest(e.y1, e.y2)
        AND dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR dropoff_lon <= (dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)) AS meridian_tower_count,
           count(*) FILTER (WHERE coalesce(len(list_filter(q_edges, lambda e: dropoff_lat > least(e.y1, e.y2) AND dropoff_lat <= greatest(e.y1, e.y2)
        AND dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR dropoff_lon <= (dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false)) AS quayside_center_count
    FROM arrivals, m, q GROUP BY 1, 2
)
SELECT * FROM pairs ORDER BY window_start LIMIT 100
