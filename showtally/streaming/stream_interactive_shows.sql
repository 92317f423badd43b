SELECT rid, start_time, min(game_start) AS first_game_start
FROM live_histories JOIN game_bonus_stats
    ON room_id = rid AND game_start >= start_time AND game_end <= close_time
GROUP BY ALL
