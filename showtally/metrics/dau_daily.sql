-- uses: readable_lines
SELECT day, count(DISTINCT identity) FILTER (action = 'launch' AND identity <> '') AS dau
FROM readable_lines GROUP BY day
