-- Trips per drop-off hour, any taxi type.
SELECT to_timestamp(floor(epoch(dropoff_ts) / 3600) * 3600) AS window_start, to_timestamp(floor(epoch(dropoff_ts) / 3600) * 3600 + 3600) AS window_end, count(*) AS event_count
FROM trips WHERE dropoff_ts IS NOT NULL GROUP BY 1, 2
