-- uses: device_apps
SELECT count(*) AS total_user FROM users JOIN device_apps ON active_device = did WHERE NOT is_robot
