SELECT send_time::DATE AS day,
    count(DISTINCT compere_id) AS recipient,
    count(DISTINCT uuid) AS presenter,
    (sum(t_price) FILTER (money_type = 'vcy'))::DECIMAL(28, 2) AS vcy,
    (sum(t_price) FILTER (money_type = 'vfc'))::DECIMAL(28, 2) AS vfc
FROM income_log WHERE send_time IS NOT NULL GROUP BY 1
