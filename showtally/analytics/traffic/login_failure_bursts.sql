-- uses: readable_lines
WITH refused AS (
    SELECT ip_addr, ts, token,
        count(*) OVER (PARTITION BY ip_addr ORDER BY ts RANGE INTERVAL 599 SECOND PRECEDING) AS recent
    FROM readable_lines
    WHERE ip_addr IS NOT NULL AND status IN ('401', '403')
        AND starts_with(request, 'POST /v1/passport/login')
)
SELECT ip_addr, min(ts) FILTER (recent >= 10) AS first_alert, max(recent) AS peak_load,
    count(*) AS failures, count(DISTINCT token) AS tokens
FROM refused GROUP BY ip_addr HAVING max(recent) >= 10
