WITH payments AS (SELECT *, complete_time::DATE AS day FROM payment_history)
SELECT day, count(DISTINCT uuid) AS user_recharged,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS recharged_amount
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM payments)
LEFT JOIN payments USING (day)
GROUP BY day
