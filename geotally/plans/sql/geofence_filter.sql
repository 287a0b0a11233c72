-- Yellow and green trips ending inside either office building, each once.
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
),
m AS (SELECT edges AS m_edges FROM zone_edges WHERE zone = 'meridian_tower'),
q AS (SELECT edges AS q_edges FROM zone_edges WHERE zone = 'quayside_center'),
kept AS (
    SELECT t.taxi_type, t.dropoff_ts, t.dropoff_lon, t.dropoff_lat
    FROM trips t, m, q
    WHERE t.taxi_type IN ('yellow', 'green')
      AND (coalesce(len(list_filter(m_edges, lambda e: t.dropoff_lat > least(e.y1, e.y2) AND t.dropoff_lat <= greatest(e.y1, e.y2)
        AND t.dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR t.dropoff_lon <= (t.dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false) OR coalesce(len(list_filter(q_edges, lambda e: t.dropoff_lat > least(e.y1, e.y2) AND t.dropoff_lat <= greatest(e.y1, e.y2)
        AND t.dropoff_lon <= greatest(e.x1, e.x2)
        AND (e.x1 = e.x2 OR t.dropoff_lon <= (t.dropoff_lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) + e.x1))) % 2 = 1, false))
)
SELECT * FROM kept
