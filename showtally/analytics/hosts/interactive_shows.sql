SELECT * FROM (
    SELECT rid, start_time, close_time, type AS show_type,
        (SELECT count(*) FROM game_bonus_stats
         WHERE room_id = rid AND game_start >= start_time AND game_end <= close_time) AS games
    FROM live_histories
)
QUALIFY max(games) OVER (PARTITION BY rid, start_time) > 0
