-- The devices that the churn model scores, and what they did.
-- uses: device_launches
SELECT identity, count(DISTINCT day) FILTER (day < DATE '2024-03-04') AS active_days,
    max(day) < DATE '2024-03-04' AS churned
FROM device_launches WHERE day BETWEEN DATE '2024-03-04' - 14 AND DATE '2024-03-04' + 13
GROUP BY identity HAVING active_days > 0
