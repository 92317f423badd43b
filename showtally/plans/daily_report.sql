-- uses: daily_metrics
SELECT * FROM daily_metrics WHERE processing_date IN (
    SELECT start_time::DATE FROM live_histories
    UNION SELECT game_start::DATE FROM game_bonus_stats
    UNION SELECT send_time::DATE FROM income_log
    UNION SELECT complete_time::DATE FROM payment_history
)
