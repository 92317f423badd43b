-- Each room's unbroken periods on air.
WITH shows AS (
    SELECT DISTINCT rid, start_time, close_time FROM live_histories
    WHERE rid IS NOT NULL AND close_time > start_time
), openings AS (
    SELECT DISTINCT rid, start_time FROM shows s
    WHERE NOT EXISTS (FROM shows o
                      WHERE o.rid = s.rid AND o.start_time < s.start_time AND o.close_time >= s.start_time)
), endings AS (
    SELECT DISTINCT rid, close_time FROM shows s
    WHERE NOT EXISTS (FROM shows o
                      WHERE o.rid = s.rid AND o.start_time <= s.close_time AND o.close_time > s.close_time)
)
SELECT rid, start_time AS on_air, min(close_time) AS off_air
FROM openings JOIN endings USING (rid) WHERE close_time > start_time GROUP BY ALL
