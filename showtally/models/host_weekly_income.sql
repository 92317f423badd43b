-- The hosts whose income is forecast, with that of the weeks before and after the cutoff.
SELECT rid,
    coalesce(sum(t_price) FILTER (days_on BETWEEN -7 AND -1), 0)::DECIMAL(28, 2) AS last_week,
    coalesce(sum(t_price) FILTER (days_on BETWEEN 0 AND 6), 0)::DECIMAL(28, 2) AS actual
FROM (SELECT DISTINCT rid FROM live_histories WHERE rid IS NOT NULL AND start_time < DATE '2024-03-11')
LEFT JOIN (
    SELECT compere_id AS rid, t_price, send_time::DATE - DATE '2024-03-11' AS days_on
    FROM income_log WHERE money_type = 'vcy' AND t_price > 0
) USING (rid)
GROUP BY rid
