-- Hourly trip counts in windows starting at half past the hour.
SELECT to_timestamp(floor((epoch(dropoff_ts) - 1800) / 3600) * 3600 + 1800) AS window_start,
       to_timestamp(floor((epoch(dropoff_ts) - 1800) / 3600) * 3600 + 5400) AS window_end,
       count(*) AS event_count
FROM trips WHERE dropoff_ts IS NOT NULL GROUP BY 1, 2
