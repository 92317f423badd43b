-- uses: daily_metrics, host_history, recharge_history, readable_lines
WITH tokens AS (
    SELECT day, count(token) FILTER (action = 'sign_up') AS sign_ups,
        count(DISTINCT token) FILTER (action = 'login') AS login_tokens
    FROM readable_lines GROUP BY day
), pairs AS (
    SELECT day,
        unnest(['new_compere', 'total_compere', 'user_registered', 'user_logined',
                'user_recharged', 'recharged_amount']) AS metric,
        unnest([new_compere, total_compere, user_registered, user_logined,
                user_recharged, recharged_amount]) AS daily,
        unnest([new_hosts, total_hosts, sign_ups, login_tokens, payers, amount]) AS history
    FROM (SELECT *, processing_date AS day FROM daily_metrics)
    LEFT JOIN host_history USING (day)
    LEFT JOIN tokens USING (day)
    LEFT JOIN recharge_history USING (day)
    WHERE day BETWEEN DATE '2024-01-22' AND DATE '2024-03-18'
)
SELECT day, metric, daily::DECIMAL(28, 2) AS daily_value,
    coalesce(history, 0)::DECIMAL(28, 2) AS history_value,
    (history_value - daily_value)::DECIMAL(28, 2) AS difference
FROM pairs
