-- uses: parsed_lines, device_apps
SELECT 'log_unreadable' AS check_name, count(*) AS total_rows, count(*) - count(ts) AS bad_rows
FROM parsed_lines
UNION ALL SELECT 'log_no_identity', count(*), count(ts) FILTER (identity IS NULL OR identity = '')
FROM parsed_lines
UNION ALL SELECT 'show_null_key', count(*), count(*) FILTER (rid IS NULL OR start_time IS NULL)
FROM live_histories
UNION ALL SELECT 'show_unclosed', count(*), count(*) - count(close_time) FROM live_histories
UNION ALL SELECT 'show_reversed', count(*), count(*) FILTER (close_time < start_time)
FROM live_histories
UNION ALL SELECT 'game_incomplete', count(*),
    count(*) FILTER (room_id IS NULL OR game_start IS NULL OR game_end IS NULL)
FROM game_bonus_stats
UNION ALL SELECT 'gift_other_currency', count(*),
    count(*) - count(*) FILTER (money_type IN ('vcy', 'vfc'))
FROM income_log
UNION ALL SELECT 'gift_unknown_sender', count(*),
    count(*) - count(*) FILTER (uuid IN (SELECT uuid FROM users))
FROM income_log
UNION ALL SELECT 'gift_repeated', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM income_log))
FROM income_log
UNION ALL SELECT 'payment_incomplete', count(*),
    count(*) FILTER (uuid IS NULL OR money IS NULL OR complete_time IS NULL)
FROM payment_history
UNION ALL SELECT 'payment_repeated', count(*),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_history))
FROM payment_history
UNION ALL SELECT 'account_unknown_device', count(*),
    count(*) - count(*) FILTER (active_device IN (SELECT did FROM device))
FROM users
UNION ALL SELECT 'device_repeated_id', count(*), count(did) - count(DISTINCT did) FROM device
UNION ALL SELECT 'device_no_app_id', count(*), count(*) - count(app_id) FROM device_apps
