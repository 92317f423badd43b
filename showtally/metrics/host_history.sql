WITH rooms AS (SELECT rid, min(start_time)::DATE AS day FROM live_histories GROUP BY rid),
arrivals AS (SELECT day, count(rid) AS new_hosts FROM rooms GROUP BY day),
days AS (
    SELECT start_time::DATE AS day, count(DISTINCT rid) AS active_hosts
    FROM live_histories WHERE start_time IS NOT NULL GROUP BY 1
)
SELECT d.day, new_hosts, active_hosts,
    (SELECT count(DISTINCT rid) FROM live_histories WHERE start_time::DATE <= d.day) AS total_hosts
FROM days d LEFT JOIN arrivals USING (day)
ORDER BY d.day
