-- uses: dated_users
SELECT table_name, t::DATE AS day, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS amount
FROM (
    SELECT 'income_log' AS table_name, send_time AS t, coalesce(t_price, 0) AS amount FROM income_log
    UNION ALL SELECT 'payment_history', complete_time, coalesce(money, 0) FROM payment_history
    UNION ALL SELECT 'live_histories', start_time, NULL FROM live_histories
    UNION ALL SELECT 'game_bonus_stats', game_start, NULL FROM game_bonus_stats
    UNION ALL SELECT 'users', created_time, NULL FROM dated_users
    UNION ALL SELECT 'device', NULL, NULL FROM device
)
GROUP BY ALL
