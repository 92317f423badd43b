SELECT (complete_time + INTERVAL 8 HOUR)::DATE AS day,
    count(DISTINCT uuid) AS payers,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS amount
FROM payment_history WHERE complete_time IS NOT NULL GROUP BY 1 ORDER BY 1
