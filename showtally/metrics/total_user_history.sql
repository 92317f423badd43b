-- uses: dated_users, device_apps
WITH counted AS (
    SELECT created_time::DATE AS created_day
    FROM dated_users JOIN device_apps ON active_device = did WHERE NOT is_robot
)
SELECT day, new_users,
    (SELECT count(*) FROM counted WHERE created_day IS NULL OR created_day <= day) AS total_user
FROM (SELECT created_day AS day, count(*) AS new_users FROM counted GROUP BY 1) WHERE day IS NOT NULL
