-- uses: device_apps
SELECT CASE WHEN did IS NULL THEN 'no_device' WHEN app_id IS NULL THEN 'no_app_id'
            WHEN is_robot THEN 'robot' ELSE 'counted' END AS category,
    app_id, count(*) AS pairs, count(DISTINCT uuid) AS accounts
FROM users LEFT JOIN device_apps ON active_device = did
GROUP BY ALL
