-- uses: account_links
WITH RECURSIVE neighbours AS (
    SELECT DISTINCT a.uuid, b.uuid AS other FROM account_links a JOIN account_links b USING (linked)
), reach (origin, uuid) AS (
    SELECT uuid, uuid FROM users u
    WHERE NOT EXISTS (FROM neighbours n WHERE n.uuid = u.uuid AND other < u.uuid)
    UNION
    SELECT origin, other FROM reach JOIN neighbours USING (uuid)
), labelled AS (
    SELECT uuid, min(origin) AS cluster_id FROM reach GROUP BY uuid
), sizes AS (
    SELECT cluster_id, count(DISTINCT uuid) AS cluster_accounts, count(DISTINCT linked) AS cluster_devices
    FROM labelled LEFT JOIN account_links USING (uuid) GROUP BY cluster_id
)
SELECT * FROM labelled JOIN sizes USING (cluster_id)
