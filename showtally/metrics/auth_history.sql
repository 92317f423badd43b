-- uses: readable_lines
SELECT day, count(token) FILTER (action = 'sign_up') AS registrations,
    count(DISTINCT token) FILTER (action = 'login') AS login_tokens
FROM readable_lines
WHERE action IN ('sign_up', 'login') AND starts_with(file_name, 'access.log')
GROUP BY day ORDER BY day OFFSET 1
