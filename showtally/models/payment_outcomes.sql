-- The accounts that the payment model scores, and what they did.
-- uses: dated_users
SELECT uuid, count(*) FILTER (days_on BETWEEN -14 AND -1) AS recent_payments,
    count(*) FILTER (days_on BETWEEN 0 AND 13) > 0 AS paid
FROM dated_users LEFT JOIN (
    SELECT uuid, complete_time::DATE - DATE '2024-03-04' AS days_on FROM payment_history WHERE money > 0
) USING (uuid)
WHERE created_time < DATE '2024-03-04' GROUP BY uuid
