-- The active users of each forecast hour, and of the same hour a week earlier.
-- uses: device_launches
WITH hourly AS (
    SELECT date_trunc('hour', ts) AS start, count(DISTINCT identity) AS active FROM device_launches GROUP BY 1
)
SELECT hour_start, coalesce(own.active, 0) AS actual, coalesce(earlier.active, 0) AS week_before
FROM range(TIMESTAMP '2024-03-11', TIMESTAMP '2024-03-18', INTERVAL 1 HOUR) hours (hour_start)
LEFT JOIN hourly own ON own.start = hour_start
LEFT JOIN hourly earlier ON earlier.start = hour_start - INTERVAL 168 HOUR
