-- uses: readable_lines
SELECT day, count(DISTINCT identity) FILTER (action = 'login') AS user_logined,
    count(DISTINCT identity) FILTER (action = 'launch' AND identity <> '') AS dau
FROM readable_lines WHERE action IN ('login', 'launch') GROUP BY day
