-- The eight host metrics of every day that a report can ask for.
-- uses: report_calendar, interactive_shows
SELECT day,
    (SELECT count(*) FROM (SELECT min(start_time) AS first FROM live_histories GROUP BY rid)
     WHERE first::DATE = day) AS new_compere,
    (SELECT count(DISTINCT rid) FROM live_histories WHERE start_time::DATE = day) AS active_compere,
    (SELECT count(DISTINCT rid) FROM live_histories WHERE start_time::DATE <= day) AS total_compere,
    (SELECT count(*) FROM live_histories WHERE start_time::DATE = day AND type = 'live') AS normal_show,
    (SELECT count(*) FROM live_histories WHERE start_time::DATE = day AND type = 'paid') AS paid_show,
    (SELECT count(*) FROM interactive_shows WHERE start_time::DATE = day) AS interactive_show,
    (SELECT count(*) FROM game_bonus_stats WHERE game_start::DATE = day AND game_id = 1) AS cheating_dice,
    (SELECT count(*) FROM game_bonus_stats WHERE game_start::DATE = day AND game_id = 2) AS qna
FROM report_calendar
