-- uses: device_apps
WITH platforms AS (
    SELECT uuid, min(os) AS os, min(channel) AS channel
    FROM users JOIN device_apps ON active_device = did GROUP BY uuid
), paid AS (
    SELECT uuid, money, date_trunc('month', complete_time)::DATE AS month_start,
        coalesce(os, 'unknown') AS os, coalesce(channel, 'unknown') AS channel
    FROM payment_history LEFT JOIN platforms USING (uuid) WHERE complete_time IS NOT NULL
)
SELECT month_start, os, channel, count(*) AS payments, count(DISTINCT uuid) AS payers,
    coalesce(sum(money), 0)::DECIMAL(28, 2) AS revenue
FROM paid GROUP BY CUBE (month_start, os, channel) HAVING count(*) > 0
