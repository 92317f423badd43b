-- uses: account_links, device_apps
WITH RECURSIVE reached (uuid, hops, nearest_robot) USING KEY (uuid) AS (
    SELECT uuid, 0, min(did) FROM account_links JOIN device_apps ON linked = did::VARCHAR
    WHERE is_robot GROUP BY uuid
    UNION ALL
    SELECT b.uuid, min(hops) + 1, min(nearest_robot)
    FROM reached r JOIN account_links a ON a.uuid = r.uuid JOIN account_links b ON b.linked = a.linked
    WHERE b.uuid NOT IN (SELECT uuid FROM recurring.reached) GROUP BY b.uuid
)
SELECT * FROM reached
