WITH shows AS (
    SELECT rid, start_time, max(close_time) AS close_time FROM live_histories
    WHERE rid IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT *, (SELECT max(start_time) FROM shows
               WHERE rid = compere_id AND send_time BETWEEN start_time AND close_time) AS show_start
    FROM income_log
)
SELECT rid, start_time, close_time, count(send_time) AS gifts, count(DISTINCT uuid) AS senders,
    coalesce(sum(t_price) FILTER (money_type = 'vcy'), 0)::DECIMAL(28, 2) AS vcy_received,
    coalesce(sum(t_price) FILTER (money_type = 'vfc'), 0)::DECIMAL(28, 2) AS vfc_received
FROM shows LEFT JOIN placed ON compere_id = rid AND show_start = start_time
GROUP BY rid, start_time, close_time
