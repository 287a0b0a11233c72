-- Per feed, every stretch of ten minutes or more in which no file landed.
WITH ordered AS (
    SELECT feed, file_name, arrived_at,
           lag(arrived_at) OVER (PARTITION BY feed ORDER BY arrived_at, file_name) AS gap_start
    FROM feed_files
)
SELECT feed, gap_start, arrived_at AS gap_end, file_name,
       (epoch_us(arrived_at) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM ordered
WHERE (epoch_us(arrived_at) - epoch_us(gap_start)) / 1000000.0 >= 600
