-- uses: readable_lines
WITH delays AS (
    SELECT (try_strptime(file_name, 'access.log-%Y%m%d.gz')::DATE - day)::INT AS days_later,
        count(*) AS requests, count(DISTINCT day) AS days
    FROM readable_lines GROUP BY 1
)
SELECT *, sum(requests) OVER (ORDER BY days_later) / sum(requests) OVER () AS share_by_then
FROM delays WHERE days_later IS NOT NULL
