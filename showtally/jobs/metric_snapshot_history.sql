-- uses: routed_runs, readable_lines, dated_users, device_apps
WITH runs AS (
    SELECT run_id, run_time, processing_date FROM routed_runs WHERE outcome = 'daily'
), rooms AS (
    SELECT run_id, count(*) FILTER (first::DATE = processing_date) AS new_compere,
        count(rid) FILTER (first::DATE <= processing_date) AS total_compere
    FROM runs LEFT JOIN (SELECT rid, min(start_time) AS first FROM live_histories GROUP BY rid)
        ON first <= run_time
    GROUP BY run_id
), seen_shows AS (
    SELECT * FROM runs LEFT JOIN live_histories
        ON start_time::DATE = processing_date AND start_time <= run_time
), interactive AS (
    SELECT DISTINCT run_id, rid, start_time, true AS has_game
    FROM seen_shows JOIN game_bonus_stats
        ON room_id = rid AND game_start >= start_time AND game_end <= close_time
    WHERE greatest(close_time, game_start, game_end) <= run_time
), shows AS (
    SELECT run_id, count(DISTINCT rid) AS active_compere, count(has_game) AS interactive_show,
        count(*) FILTER (type = 'live') AS normal_show, count(*) FILTER (type = 'paid') AS paid_show
    FROM seen_shows LEFT JOIN interactive USING (run_id, rid, start_time) GROUP BY run_id
), games AS (
    SELECT run_id, count(*) FILTER (game_id = 1) AS cheating_dice, count(*) FILTER (game_id = 2) AS qna
    FROM runs LEFT JOIN game_bonus_stats ON game_start::DATE = processing_date AND game_start <= run_time
    GROUP BY run_id
), gifts AS (
    SELECT run_id, count(DISTINCT compere_id) AS recipient, count(DISTINCT uuid) AS presenter,
        coalesce(sum(t_price) FILTER (money_type = 'vcy'), 0)::DECIMAL(28, 2) AS vcy_received,
        coalesce(sum(t_price) FILTER (money_type = 'vfc'), 0)::DECIMAL(28, 2) AS vfc_received
    FROM runs LEFT JOIN income_log ON send_time::DATE = processing_date AND send_time <= run_time
    GROUP BY run_id
), payments AS (
    SELECT run_id, count(DISTINCT uuid) AS user_recharged,
        coalesce(sum(money), 0)::DECIMAL(28, 2) AS recharged_amount
    FROM runs LEFT JOIN payment_history
        ON complete_time::DATE = processing_date AND complete_time <= run_time
    GROUP BY run_id
), logs AS (
    SELECT run_id, count(DISTINCT identity) FILTER (action = 'login') AS user_logined,
        count(DISTINCT identity) FILTER (action = 'launch' AND identity <> '') AS dau
    FROM runs LEFT JOIN readable_lines ON day = processing_date AND ts <= run_time
    GROUP BY run_id
), counted AS (
    SELECT created_time FROM dated_users JOIN device_apps ON active_device = did WHERE NOT is_robot
)
SELECT run_id, run_time, processing_date, new_compere, active_compere, total_compere, normal_show,
    paid_show, interactive_show, cheating_dice, qna, recipient, presenter, vcy_received, vfc_received,
    (SELECT count(*) FROM dated_users
     WHERE created_time::DATE = processing_date AND created_time <= run_time) AS user_registered,
    user_logined, user_recharged, recharged_amount,
    (SELECT count(*) FROM counted WHERE created_time IS NULL OR created_time <= run_time) AS total_user,
    dau
FROM runs JOIN rooms USING (run_id) JOIN shows USING (run_id) JOIN games USING (run_id)
JOIN gifts USING (run_id) JOIN payments USING (run_id) JOIN logs USING (run_id)
