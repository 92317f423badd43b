SELECT compere_id,
    row_number() OVER (PARTITION BY compere_id ORDER BY given DESC, uuid)::INT AS place,
    uuid, gifts, given, given / sum(given) OVER (PARTITION BY compere_id) AS share
FROM (
    SELECT compere_id, uuid, count(*) AS gifts, sum(t_price)::DECIMAL(28, 2) AS given
    FROM income_log
    WHERE money_type = 'vcy' AND t_price > 0 AND uuid IS NOT NULL AND compere_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
