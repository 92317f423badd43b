SELECT room_id, game_id, game_start, game_end,
    CASE WHEN room_id IS NULL OR game_start IS NULL OR game_end IS NULL THEN 'incomplete'
         WHEN EXISTS (FROM live_histories
                      WHERE rid = room_id AND game_start BETWEEN start_time AND close_time) THEN 'overrun'
         WHEN EXISTS (FROM live_histories
                      WHERE rid = room_id AND close_time IS NULL AND start_time <= game_start
                          AND start_time::DATE = game_start::DATE) THEN 'show_unclosed'
         ELSE 'off_air' END AS reason
FROM game_bonus_stats
WHERE NOT EXISTS (FROM live_histories
                  WHERE rid = room_id AND start_time <= game_start AND close_time >= game_end)
