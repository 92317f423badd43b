SELECT time_bucket(INTERVAL 15 MINUTE, send_time) - to_minutes(back) AS window_start, compere_id,
    count(*) AS gifts,
    coalesce(sum(t_price) FILTER (money_type = 'vcy'), 0)::DECIMAL(28, 2) AS vcy_received,
    coalesce(sum(t_price) FILTER (money_type = 'vfc'), 0)::DECIMAL(28, 2) AS vfc_received
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM income_log)
WHERE compere_id IS NOT NULL AND send_time IS NOT NULL GROUP BY 1, 2
