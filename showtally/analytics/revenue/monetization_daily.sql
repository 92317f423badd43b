-- uses: readable_lines
WITH facts AS (
    SELECT day, nullif(identity, '') AS identity FROM readable_lines WHERE action = 'launch'
    UNION ALL BY NAME
    SELECT complete_time::DATE AS day, uuid, money,
        complete_time = min(complete_time) OVER (PARTITION BY uuid) AS is_first
    FROM payment_history WHERE complete_time IS NOT NULL
)
SELECT day, count(DISTINCT identity) AS dau, count(DISTINCT uuid) AS payers,
    count(DISTINCT uuid) FILTER (is_first) AS first_time_payers,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS revenue,
    revenue / nullif(dau, 0) AS revenue_per_active, revenue / nullif(payers, 0) AS revenue_per_payer
FROM facts GROUP BY day
