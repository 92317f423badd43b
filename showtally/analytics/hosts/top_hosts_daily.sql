SELECT day, money_type,
    row_number() OVER (PARTITION BY day, money_type ORDER BY received DESC, compere_id)::INT AS place,
    compere_id, received, senders
FROM (
    SELECT send_time::DATE AS day, money_type, compere_id, sum(t_price)::DECIMAL(28, 2) AS received,
        count(DISTINCT uuid) AS senders
    FROM income_log
    WHERE money_type IN ('vcy', 'vfc') AND compere_id IS NOT NULL AND send_time IS NOT NULL
        AND t_price IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
