WITH cells AS (
    SELECT send_time::DATE AS day, money_type, sum(t_price)::DECIMAL(28, 2) AS amount
    FROM income_log WHERE send_time IS NOT NULL AND money_type IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT day, unnest((SELECT list(DISTINCT money_type) FROM cells)) AS money_type
    FROM (SELECT DISTINCT day FROM cells)
)
SELECT * FROM grid LEFT JOIN cells USING (day, money_type)
