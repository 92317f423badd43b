-- uses: device_launches, device_apps
SELECT day, count(*) AS dau, count(*) FILTER (NOT robot) AS human_dau,
    count(*) FILTER (robot) AS robot_dau, count(*) FILTER (robot IS NULL) AS unknown_dau
FROM (
    SELECT day, identity, bool_or(is_robot) AS robot
    FROM (SELECT DISTINCT day, identity FROM device_launches)
    LEFT JOIN device_apps ON did::VARCHAR = identity GROUP BY ALL
)
GROUP BY day
