-- uses: parsed_lines
WITH logs AS (SELECT * FROM parsed_lines WHERE starts_with(file_name, 'access.log')),
shared AS (SELECT line FROM logs GROUP BY line HAVING count(DISTINCT file_name) > 1)
SELECT file_name, count(*) AS line_count, count(ts) AS requests, min(ts) AS first_time,
    max(ts) AS last_time, count(DISTINCT line) AS distinct_lines,
    count(*) FILTER (line IN (SELECT line FROM shared)) AS shared_lines
FROM logs GROUP BY file_name
