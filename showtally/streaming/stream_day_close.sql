-- uses: readable_lines
WITH arrived AS (
    SELECT *, dense_rank() OVER (ORDER BY file_name = 'access.log', file_name) AS nth_file
    FROM readable_lines WHERE starts_with(file_name, 'access.log')
), closings AS (
    SELECT day, min(nth_file) AS closing_file
    FROM (SELECT DISTINCT day FROM arrived)
    JOIN (SELECT nth_file, max(ts) AS latest FROM arrived GROUP BY nth_file)
        ON latest >= day + INTERVAL 25 HOUR
    GROUP BY day
)
SELECT day, count(DISTINCT identity) FILTER (action = 'login') AS user_logined,
    count(DISTINCT identity) FILTER (action = 'launch' AND identity <> '') AS dau
FROM arrived JOIN closings USING (day)
WHERE action IN ('login', 'launch') AND nth_file <= closing_file GROUP BY day
