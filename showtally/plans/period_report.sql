-- uses: readable_lines
WITH facts AS (
    SELECT start_time AS t, 1 AS show_row, rid FROM live_histories
    UNION ALL BY NAME SELECT send_time AS t, uuid AS sender, money_type, t_price FROM income_log
    UNION ALL BY NAME SELECT complete_time AS t, uuid AS payer, money FROM payment_history
    UNION ALL BY NAME
    SELECT ts AS t, nullif(identity, '') AS identity FROM readable_lines WHERE action = 'launch'
), grains AS (
    SELECT *, unnest(['week', 'month', 'all']) AS grain,
        unnest([date_trunc('week', t), date_trunc('month', t), NULL]) AS period
    FROM facts WHERE t IS NOT NULL
)
SELECT grain, coalesce(period, min(t))::DATE AS period_start,
    count(show_row) AS shows,
    count(DISTINCT rid) AS active_hosts,
    count(DISTINCT sender) AS senders,
    coalesce(sum(t_price) FILTER (money_type = 'vcy'), 0)::DECIMAL(28, 2) AS vcy_received,
    coalesce(sum(t_price) FILTER (money_type = 'vfc'), 0)::DECIMAL(28, 2) AS vfc_received,
    count(DISTINCT payer) AS payers,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS recharged_amount,
    count(DISTINCT identity) AS active_users
FROM grains GROUP BY grain, period
