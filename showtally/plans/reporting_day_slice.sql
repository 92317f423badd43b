-- uses: routed_runs
WITH sizes AS (
    SELECT run_id,
        (SELECT count(*) FROM live_histories WHERE start_time::DATE = processing_date) AS shows,
        (SELECT count(*) FROM game_bonus_stats WHERE game_start::DATE = processing_date) AS games,
        (SELECT count(*) FROM income_log WHERE send_time::DATE = processing_date) AS gifts,
        (SELECT count(*) FROM payment_history WHERE complete_time::DATE = processing_date) AS payments
    FROM routed_runs WHERE outcome = 'daily'
)
SELECT * EXCLUDE (run_time) FROM routed_runs LEFT JOIN sizes USING (run_id)
