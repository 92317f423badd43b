-- uses: device_launches
WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM device_launches
)
SELECT d.day, count(DISTINCT identity) FILTER (l.day = d.day) AS dau,
    count(DISTINCT identity) FILTER (l.day > d.day - 7) AS wau,
    count(DISTINCT identity) AS mau, dau / nullif(mau, 0) AS stickiness
FROM days d LEFT JOIN (SELECT DISTINCT identity, day FROM device_launches) l
    ON l.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
