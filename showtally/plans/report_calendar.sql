-- Every day from the first to the last that occurs in a table or in a default reporting range.
WITH times AS (
    SELECT start_time AS t FROM live_histories
    UNION SELECT game_start FROM game_bonus_stats
    UNION SELECT send_time FROM income_log
    UNION SELECT complete_time FROM payment_history
    UNION SELECT try_strptime(regexp_extract(line, '\[(\d\d/\w+/\d+)', 1), '%d/%b/%Y') FROM access_log
    UNION SELECT unnest([run_time, processing_time]) FROM report_runs
    UNION SELECT unnest([TIMESTAMP '2024-01-22', TIMESTAMP '2024-03-18'])
)
SELECT unnest(generate_series(min(t)::DATE - 1, max(t)::DATE, INTERVAL 1 DAY))::DATE AS day FROM times
