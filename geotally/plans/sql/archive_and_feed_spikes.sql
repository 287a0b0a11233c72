-- Surge alerts over archive and feed together.
WITH split AS (
    SELECT file_name, line_no, line, string_split(line, ',') AS f
    FROM trip_lines WHERE NOT regexp_full_match(line, '\s*')
),
tagged AS (SELECT *, nullif(CASE WHEN f[1] LIKE '"%"' AND length(f[1]) >= 2 THEN f[1][2:length(f[1]) - 1] ELSE f[1] END, '') AS tag, len(f) AS n_fields FROM split),
normalized AS (
    SELECT file_name, line_no, line, n_fields, tag AS taxi_type,
           CASE WHEN tag = 'yellow' THEN nullif(CASE WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN f[2][2:length(f[2]) - 1] ELSE f[2] END, '') WHEN tag = 'green' THEN nullif(CASE WHEN f[2] LIKE '"%"' AND length(f[2]) >= 2 THEN f[2][2:length(f[2]) - 1] ELSE f[2] END, '') END AS vendor_id,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN f[3][2:length(f[3]) - 1] ELSE f[3] END, ''), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN timezone('UTC', TRY_CAST(replace(nullif(CASE WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN f[3][2:length(f[3]) - 1] ELSE f[3] END, ''), 'T', ' ') AS TIMESTAMP)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN f[3][2:length(f[3]) - 1] ELSE f[3] END, ''), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN timezone('UTC', TRY_CAST(replace(nullif(CASE WHEN f[3] LIKE '"%"' AND length(f[3]) >= 2 THEN f[3][2:length(f[3]) - 1] ELSE f[3] END, ''), 'T', ' ') AS TIMESTAMP)) END END AS pickup_ts,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN f[4][2:length(f[4]) - 1] ELSE f[4] END, ''), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN timezone('UTC', TRY_CAST(replace(nullif(CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN f[4][2:length(f[4]) - 1] ELSE f[4] END, ''), 'T', ' ') AS TIMESTAMP)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN f[4][2:length(f[4]) - 1] ELSE f[4] END, ''), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN timezone('UTC', TRY_CAST(replace(nullif(CASE WHEN f[4] LIKE '"%"' AND length(f[4]) >= 2 THEN f[4][2:length(f[4]) - 1] ELSE f[4] END, ''), 'T', ' ') AS TIMESTAMP)) END END AS dropoff_ts,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN f[5][2:length(f[5]) - 1] ELSE f[5] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN f[5][2:length(f[5]) - 1] ELSE f[5] END, '') AS INTEGER) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[11] LIKE '"%"' AND length(f[11]) >= 2 THEN f[11][2:length(f[11]) - 1] ELSE f[11] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[11] LIKE '"%"' AND length(f[11]) >= 2 THEN f[11][2:length(f[11]) - 1] ELSE f[11] END, '') AS INTEGER) END END AS passenger_count,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN f[6][2:length(f[6]) - 1] ELSE f[6] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN f[6][2:length(f[6]) - 1] ELSE f[6] END, '') AS DOUBLE) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[12] LIKE '"%"' AND length(f[12]) >= 2 THEN f[12][2:length(f[12]) - 1] ELSE f[12] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[12] LIKE '"%"' AND length(f[12]) >= 2 THEN f[12][2:length(f[12]) - 1] ELSE f[12] END, '') AS DOUBLE) END END AS trip_distance,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN f[7][2:length(f[7]) - 1] ELSE f[7] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN f[7][2:length(f[7]) - 1] ELSE f[7] END, '') AS DOUBLE) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN f[7][2:length(f[7]) - 1] ELSE f[7] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[7] LIKE '"%"' AND length(f[7]) >= 2 THEN f[7][2:length(f[7]) - 1] ELSE f[7] END, '') AS DOUBLE) END END AS pickup_lon,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN f[8][2:length(f[8]) - 1] ELSE f[8] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN f[8][2:length(f[8]) - 1] ELSE f[8] END, '') AS DOUBLE) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN f[8][2:length(f[8]) - 1] ELSE f[8] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[8] LIKE '"%"' AND length(f[8]) >= 2 THEN f[8][2:length(f[8]) - 1] ELSE f[8] END, '') AS DOUBLE) END END AS pickup_lat,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN f[9][2:length(f[9]) - 1] ELSE f[9] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN f[9][2:length(f[9]) - 1] ELSE f[9] END, '') AS INTEGER) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN f[6][2:length(f[6]) - 1] ELSE f[6] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[6] LIKE '"%"' AND length(f[6]) >= 2 THEN f[6][2:length(f[6]) - 1] ELSE f[6] END, '') AS INTEGER) END END AS rate_code,
           CASE WHEN tag = 'yellow' THEN nullif(CASE WHEN f[10] LIKE '"%"' AND length(f[10]) >= 2 THEN f[10][2:length(f[10]) - 1] ELSE f[10] END, '') WHEN tag = 'green' THEN nullif(CASE WHEN f[5] LIKE '"%"' AND length(f[5]) >= 2 THEN f[5][2:length(f[5]) - 1] ELSE f[5] END, '') END AS store_and_fwd,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[11] LIKE '"%"' AND length(f[11]) >= 2 THEN f[11][2:length(f[11]) - 1] ELSE f[11] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[11] LIKE '"%"' AND length(f[11]) >= 2 THEN f[11][2:length(f[11]) - 1] ELSE f[11] END, '') AS DOUBLE) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN f[9][2:length(f[9]) - 1] ELSE f[9] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[9] LIKE '"%"' AND length(f[9]) >= 2 THEN f[9][2:length(f[9]) - 1] ELSE f[9] END, '') AS DOUBLE) END END AS dropoff_lon,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[12] LIKE '"%"' AND length(f[12]) >= 2 THEN f[12][2:length(f[12]) - 1] ELSE f[12] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[12] LIKE '"%"' AND length(f[12]) >= 2 THEN f[12][2:length(f[12]) - 1] ELSE f[12] END, '') AS DOUBLE) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[10] LIKE '"%"' AND length(f[10]) >= 2 THEN f[10][2:length(f[10]) - 1] ELSE f[10] END, ''), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(nullif(CASE WHEN f[10] LIKE '"%"' AND length(f[10]) >= 2 THEN f[10][2:length(f[10]) - 1] ELSE f[10] END, '') AS DOUBLE) END END AS dropoff_lat,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[13] LIKE '"%"' AND length(f[13]) >= 2 THEN f[13][2:length(f[13]) - 1] ELSE f[13] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[13] LIKE '"%"' AND length(f[13]) >= 2 THEN f[13][2:length(f[13]) - 1] ELSE f[13] END, '') AS INTEGER) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[21] LIKE '"%"' AND length(f[21]) >= 2 THEN f[21][2:length(f[21]) - 1] ELSE f[21] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[21] LIKE '"%"' AND length(f[21]) >= 2 THEN f[21][2:length(f[21]) - 1] ELSE f[21] END, '') AS INTEGER) END END AS payment_type,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[14] LIKE '"%"' AND length(f[14]) >= 2 THEN f[14][2:length(f[14]) - 1] ELSE f[14] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[14] LIKE '"%"' AND length(f[14]) >= 2 THEN f[14][2:length(f[14]) - 1] ELSE f[14] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[13] LIKE '"%"' AND length(f[13]) >= 2 THEN f[13][2:length(f[13]) - 1] ELSE f[13] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[13] LIKE '"%"' AND length(f[13]) >= 2 THEN f[13][2:length(f[13]) - 1] ELSE f[13] END, '') AS DECIMAL(10,2)) END END AS fare_amount,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[15] LIKE '"%"' AND length(f[15]) >= 2 THEN f[15][2:length(f[15]) - 1] ELSE f[15] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[15] LIKE '"%"' AND length(f[15]) >= 2 THEN f[15][2:length(f[15]) - 1] ELSE f[15] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[14] LIKE '"%"' AND length(f[14]) >= 2 THEN f[14][2:length(f[14]) - 1] ELSE f[14] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[14] LIKE '"%"' AND length(f[14]) >= 2 THEN f[14][2:length(f[14]) - 1] ELSE f[14] END, '') AS DECIMAL(10,2)) END END AS extra,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[16] LIKE '"%"' AND length(f[16]) >= 2 THEN f[16][2:length(f[16]) - 1] ELSE f[16] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[16] LIKE '"%"' AND length(f[16]) >= 2 THEN f[16][2:length(f[16]) - 1] ELSE f[16] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[15] LIKE '"%"' AND length(f[15]) >= 2 THEN f[15][2:length(f[15]) - 1] ELSE f[15] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[15] LIKE '"%"' AND length(f[15]) >= 2 THEN f[15][2:length(f[15]) - 1] ELSE f[15] END, '') AS DECIMAL(10,2)) END END AS mta_tax,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[17] LIKE '"%"' AND length(f[17]) >= 2 THEN f[17][2:length(f[17]) - 1] ELSE f[17] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[17] LIKE '"%"' AND length(f[17]) >= 2 THEN f[17][2:length(f[17]) - 1] ELSE f[17] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[16] LIKE '"%"' AND length(f[16]) >= 2 THEN f[16][2:length(f[16]) - 1] ELSE f[16] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[16] LIKE '"%"' AND length(f[16]) >= 2 THEN f[16][2:length(f[16]) - 1] ELSE f[16] END, '') AS DECIMAL(10,2)) END END AS tip_amount,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[18] LIKE '"%"' AND length(f[18]) >= 2 THEN f[18][2:length(f[18]) - 1] ELSE f[18] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[18] LIKE '"%"' AND length(f[18]) >= 2 THEN f[18][2:length(f[18]) - 1] ELSE f[18] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[17] LIKE '"%"' AND length(f[17]) >= 2 THEN f[17][2:length(f[17]) - 1] ELSE f[17] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[17] LIKE '"%"' AND length(f[17]) >= 2 THEN f[17][2:length(f[17]) - 1] ELSE f[17] END, '') AS DECIMAL(10,2)) END END AS tolls_amount,
           CASE WHEN tag = 'yellow' THEN NULL WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[18] LIKE '"%"' AND length(f[18]) >= 2 THEN f[18][2:length(f[18]) - 1] ELSE f[18] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[18] LIKE '"%"' AND length(f[18]) >= 2 THEN f[18][2:length(f[18]) - 1] ELSE f[18] END, '') AS DECIMAL(10,2)) END END AS ehail_fee,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[19] LIKE '"%"' AND length(f[19]) >= 2 THEN f[19][2:length(f[19]) - 1] ELSE f[19] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[19] LIKE '"%"' AND length(f[19]) >= 2 THEN f[19][2:length(f[19]) - 1] ELSE f[19] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[19] LIKE '"%"' AND length(f[19]) >= 2 THEN f[19][2:length(f[19]) - 1] ELSE f[19] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[19] LIKE '"%"' AND length(f[19]) >= 2 THEN f[19][2:length(f[19]) - 1] ELSE f[19] END, '') AS DECIMAL(10,2)) END END AS improvement_surcharge,
           CASE WHEN tag = 'yellow' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[20] LIKE '"%"' AND length(f[20]) >= 2 THEN f[20][2:length(f[20]) - 1] ELSE f[20] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[20] LIKE '"%"' AND length(f[20]) >= 2 THEN f[20][2:length(f[20]) - 1] ELSE f[20] END, '') AS DECIMAL(10,2)) END WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[20] LIKE '"%"' AND length(f[20]) >= 2 THEN f[20][2:length(f[20]) - 1] ELSE f[20] END, ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN TRY_CAST(nullif(CASE WHEN f[20] LIKE '"%"' AND length(f[20]) >= 2 THEN f[20][2:length(f[20]) - 1] ELSE f[20] END, '') AS DECIMAL(10,2)) END END AS total_amount,
           CASE WHEN tag = 'yellow' THEN NULL WHEN tag = 'green' THEN CASE WHEN regexp_full_match(nullif(CASE WHEN f[22] LIKE '"%"' AND length(f[22]) >= 2 THEN f[22][2:length(f[22]) - 1] ELSE f[22] END, ''), '[+-]?\d+') THEN TRY_CAST(nullif(CASE WHEN f[22] LIKE '"%"' AND length(f[22]) >= 2 THEN f[22][2:length(f[22]) - 1] ELSE f[22] END, '') AS INTEGER) END END AS trip_type
    FROM tagged
),
both_sources AS (
    SELECT taxi_type, dropoff_ts, dropoff_lon, dropoff_lat FROM trips
    UNION ALL
    SELECT taxi_type, dropoff_ts, dropoff_lon, dropoff_lat FROM normalized
),
zone_edges AS (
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
    SELECT taxi_type, dropoff_ts, dropoff_lon, dropoff_lat FROM both_sources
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
