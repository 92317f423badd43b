-- The devices that the robot model scores, with their labels and folds.
-- uses: readable_lines, device_apps
SELECT did, count(*) AS requests, is_robot, ((did % 5 + 5) % 5)::INT AS fold
FROM (SELECT did, bool_or(is_robot) AS is_robot FROM device_apps WHERE app_id IS NOT NULL GROUP BY did)
JOIN readable_lines ON identity = did::VARCHAR GROUP BY did, is_robot
