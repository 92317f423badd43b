WITH gifts AS (
    SELECT uuid, compere_id, send_time, t_price FROM income_log
    WHERE money_type = 'vcy' AND uuid IS NOT NULL AND send_time IS NOT NULL
), recharges AS (
    SELECT uuid, complete_time AS recharge_time, sum(money)::DECIMAL(28, 2) AS recharge_amount
    FROM payment_history WHERE money > 0 AND complete_time IS NOT NULL GROUP BY ALL
)
SELECT g.*, recharge_time, recharge_amount,
    CASE WHEN recharge_time IS NOT NULL
         THEN sum(coalesce(t_price, 0)) OVER (PARTITION BY g.uuid, recharge_time ORDER BY send_time)
         END::DECIMAL(28, 2) AS given_since
FROM gifts g ASOF LEFT JOIN recharges r ON r.uuid = g.uuid AND send_time >= recharge_time
