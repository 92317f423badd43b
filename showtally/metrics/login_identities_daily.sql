-- uses: readable_lines
SELECT day, count(DISTINCT identity) FILTER (action = 'login') AS user_logined
FROM readable_lines GROUP BY day
