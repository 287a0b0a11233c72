-- Closed hourly archive counts: hours ending by the latest drop-off minus one hour.
WITH hourly AS (
    SELECT to_timestamp(floor(epoch(dropoff_ts) / 3600) * 3600) AS window_start,
           to_timestamp(floor(epoch(dropoff_ts) / 3600) * 3600 + 3600) AS window_end,
           count(*) AS event_count
    FROM trips WHERE dropoff_ts IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM hourly
WHERE window_end <= (SELECT max(dropoff_ts) - INTERVAL 1 HOUR FROM trips)
