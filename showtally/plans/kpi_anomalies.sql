-- uses: readable_lines
WITH observed AS (
    SELECT 'dau' AS metric, day, count(DISTINCT nullif(identity, ''))::DECIMAL(28, 2) AS amount
    FROM readable_lines WHERE action = 'launch' GROUP BY day
    UNION ALL SELECT 'shows', start_time::DATE, count(*) FROM live_histories GROUP BY 2
    UNION ALL SELECT 'vcy_received', send_time::DATE, sum(t_price)
    FROM income_log WHERE money_type = 'vcy' GROUP BY 2
    UNION ALL SELECT 'recharged_amount', complete_time::DATE, sum(money) FROM payment_history GROUP BY 2
), series AS (
    SELECT metric, day, (coalesce(amount, 0) * 100)::BIGINT AS cents
    FROM (SELECT metric, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM observed GROUP BY metric)
    LEFT JOIN observed USING (metric, day)
), earlier AS (
    SELECT s.*, e.cents AS past, median(e.cents) OVER (PARTITION BY s.metric, s.day) AS middle
    FROM series s JOIN series e ON e.metric = s.metric AND e.day BETWEEN s.day - 14 AND s.day - 1
)
SELECT metric, day, (cents * 0.01)::DECIMAL(28, 2) AS actual, middle / 100 AS baseline,
    median(abs(past - middle)) / 100 AS spread,
    abs(cents - middle) > 5 * median(abs(past - middle)) AS is_anomaly
FROM earlier GROUP BY metric, day, cents, middle HAVING count(*) = 14
