-- uses: dated_users
WITH payers AS (
    SELECT uuid, created_time,
        (SELECT min(complete_time) FROM payment_history p
         WHERE p.uuid = u.uuid AND money > 0 AND complete_time >= created_time
             AND complete_time < created_time + INTERVAL 168 HOUR) AS first_paid
    FROM dated_users u WHERE created IS NOT NULL
), senders AS (
    SELECT *, EXISTS (FROM income_log g
                      WHERE g.uuid = p.uuid AND money_type = 'vcy' AND send_time >= first_paid
                          AND send_time < created_time + INTERVAL 168 HOUR) AS has_given
    FROM payers p
)
SELECT created_time::DATE AS created_day, count(*) AS registered, count(first_paid) AS paid,
    count(*) FILTER (has_given) AS gifted,
    median(epoch_us(first_paid) - epoch_us(created_time)) / 3600e6 AS median_hours_to_pay
FROM senders GROUP BY 1
