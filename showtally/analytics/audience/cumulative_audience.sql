-- uses: device_launches
WITH members AS (
    SELECT * FROM (
        SELECT 'host' AS population, rid::VARCHAR AS member, start_time::DATE AS day FROM live_histories
        UNION SELECT 'sender', uuid, send_time::DATE FROM income_log
        UNION SELECT 'payer', uuid, complete_time::DATE FROM payment_history
        UNION SELECT 'device', identity, day FROM device_launches
    ) WHERE member IS NOT NULL AND day IS NOT NULL
), days AS (
    SELECT population, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM members GROUP BY population
)
SELECT d.population, d.day,
    count(DISTINCT member) - count(DISTINCT member) FILTER (m.day < d.day) AS new_members,
    count(*) FILTER (m.day = d.day) AS active_members, count(DISTINCT member) AS total_members
FROM days d JOIN members m ON m.population = d.population AND m.day <= d.day
GROUP BY d.population, d.day
