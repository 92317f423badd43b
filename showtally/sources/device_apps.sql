-- Device registrations with the attributes from their JSON.
SELECT did, info ->> '$.app_id' AS app_id, info ->> '$.os' AS os, info ->> '$.channel' AS channel,
    app_id IN ('example.robot.android', 'example.robot.ios') AS is_robot
FROM (SELECT did, CASE WHEN json_valid(device_info) THEN device_info END AS info FROM device)
