WITH formats AS (
    SELECT type AS show_type, epoch_us(close_time) - epoch_us(start_time) AS micros,
        EXISTS (FROM game_bonus_stats
                WHERE room_id = rid AND game_start >= start_time AND game_end <= close_time) AS has_game,
        (SELECT coalesce(sum(t_price), 0) FROM income_log
         WHERE money_type = 'vcy' AND compere_id = rid AND send_time BETWEEN start_time AND close_time)
            AS income
    FROM live_histories WHERE type IN ('live', 'paid') AND rid IS NOT NULL AND close_time > start_time
)
SELECT show_type, has_game, count(*) AS shows, sum(micros) / 3600e6 AS show_hours,
    sum(income)::DECIMAL(28, 2) AS vcy_received, vcy_received / show_hours AS vcy_per_hour
FROM formats GROUP BY show_type, has_game
