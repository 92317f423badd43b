-- uses: readable_lines
WITH measured(day, metric, value) AS (
    SELECT start_time::DATE, 'replay_shows', count(*) FILTER (type = 'replay')
    FROM live_histories GROUP BY 1
    UNION ALL SELECT game_start::DATE, 'game_rooms', count(DISTINCT room_id)
    FROM game_bonus_stats GROUP BY 1
    UNION ALL SELECT send_time::DATE, 'ticket_value', sum(t_price) FILTER (money_type = 'ticket')
    FROM income_log GROUP BY 1
    UNION ALL SELECT send_time::DATE, 'vcy_senders', count(DISTINCT uuid) FILTER (money_type = 'vcy')
    FROM income_log GROUP BY 1
    UNION ALL SELECT complete_time::DATE, 'refunded_amount', sum(money) FILTER (money < 0)
    FROM payment_history GROUP BY 1
    UNION ALL SELECT day, 'ordering_devices', count(DISTINCT nullif(identity, ''))
        FILTER (status = '200' AND starts_with(request, 'POST /v1/wallet/orders'))
    FROM readable_lines GROUP BY 1
), wanted AS (
    SELECT DISTINCT day, unnest(['replay_shows', 'game_rooms', 'ticket_value', 'vcy_senders',
                                 'refunded_amount', 'ordering_devices']) AS metric
    FROM measured WHERE day IS NOT NULL
)
SELECT day, metric, coalesce(value, 0)::DECIMAL(28, 2) AS metric_value
FROM wanted LEFT JOIN measured USING (day, metric)
