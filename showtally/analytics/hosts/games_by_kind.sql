SELECT game_start::DATE AS day, game_id, count(*) AS games, count(DISTINCT room_id) AS rooms
FROM game_bonus_stats WHERE game_start IS NOT NULL GROUP BY ALL
