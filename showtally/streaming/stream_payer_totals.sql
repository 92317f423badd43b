SELECT uuid, uuid IN (SELECT uuid FROM users) AS known_account, count(*) AS payments,
    sum(money)::DECIMAL(28, 2) AS amount, min(complete_time) AS first_payment,
    max(complete_time) AS last_payment
FROM (SELECT DISTINCT * FROM payment_history WHERE COLUMNS(*) IS NOT NULL) GROUP BY uuid
