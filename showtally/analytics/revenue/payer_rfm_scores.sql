WITH payers AS (
    SELECT uuid,
        (max(max(complete_time::DATE)) OVER () - max(complete_time::DATE))::INT AS recency_days,
        count(*) AS payments, sum(money)::DECIMAL(28, 2) AS amount
    FROM payment_history WHERE uuid IS NOT NULL AND complete_time IS NOT NULL AND money > 0
    GROUP BY uuid
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS m_score
FROM payers
