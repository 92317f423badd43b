-- uses: dated_users, device_apps
WITH paid AS (
    SELECT u.uuid, count(complete_time) AS payments,
        coalesce(sum(money), 0)::DECIMAL(28, 2) AS paid_amount, min(complete_time) AS first_payment
    FROM users u LEFT JOIN payment_history p ON p.uuid = u.uuid AND complete_time IS NOT NULL
    GROUP BY u.uuid
), given AS (
    SELECT u.uuid, count(send_time) AS gifts,
        coalesce(sum(t_price) FILTER (money_type = 'vcy'), 0)::DECIMAL(28, 2) AS vcy_sent,
        coalesce(sum(t_price) FILTER (money_type = 'vfc'), 0)::DECIMAL(28, 2) AS vfc_sent,
        count(DISTINCT compere_id) AS hosts
    FROM users u LEFT JOIN income_log g ON g.uuid = u.uuid AND send_time IS NOT NULL
    GROUP BY u.uuid
), favourites AS (
    SELECT uuid, compere_id AS top_host FROM income_log
    WHERE send_time IS NOT NULL AND compere_id IS NOT NULL GROUP BY uuid, compere_id
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY count(*) DESC, compere_id) = 1
)
SELECT uuid, created_time::DATE AS created_day,
    EXISTS (FROM device_apps d WHERE did = active_device AND d.is_robot) AS is_robot,
    payments, paid_amount, first_payment, gifts, vcy_sent, vfc_sent, hosts, top_host
FROM dated_users JOIN paid USING (uuid) JOIN given USING (uuid) LEFT JOIN favourites USING (uuid)
