-- uses: host_metrics
WITH starts AS (
    SELECT start_time::DATE AS day FROM live_histories
    UNION SELECT game_start::DATE FROM game_bonus_stats
)
SELECT * FROM host_metrics
WHERE day BETWEEN (SELECT min(day) FROM starts) AND (SELECT max(day) FROM starts)
