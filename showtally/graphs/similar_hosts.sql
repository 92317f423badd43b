WITH edges AS (
    SELECT uuid, compere_id, count(*) OVER (PARTITION BY compere_id) AS audience
    FROM (SELECT DISTINCT uuid, compere_id FROM income_log WHERE uuid IS NOT NULL)
), pairs AS (
    SELECT a.compere_id, b.compere_id AS other_id, count(*) AS shared_senders,
        count(*) / (a.audience + b.audience - count(*)) AS jaccard
    FROM edges a JOIN edges b ON a.uuid = b.uuid AND a.compere_id <> b.compere_id
    GROUP BY a.compere_id, b.compere_id, a.audience, b.audience HAVING count(*) >= 2
)
SELECT compere_id,
    row_number() OVER (PARTITION BY compere_id ORDER BY jaccard DESC, other_id)::INT AS place,
    other_id, shared_senders, jaccard
FROM pairs QUALIFY place <= 5
