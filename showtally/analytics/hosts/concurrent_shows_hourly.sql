-- uses: air_stretches
WITH pieces AS (
    SELECT *, unnest(range(date_trunc('hour', on_air), off_air, INTERVAL 1 HOUR)) AS hour_start
    FROM air_stretches
), levels AS (
    SELECT hour_start, instant, count(DISTINCT rid) AS rooms,
        count(*) FILTER (on_air <= instant AND instant < off_air) AS at_once
    FROM (SELECT DISTINCT hour_start, greatest(on_air, hour_start) AS instant FROM pieces)
    JOIN pieces USING (hour_start) GROUP BY ALL
)
SELECT hour_start, rooms, at_once AS peak_rooms, instant AS peak_time FROM levels
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY at_once DESC, instant) = 1
