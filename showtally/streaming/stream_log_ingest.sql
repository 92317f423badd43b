-- uses: parsed_lines
SELECT file_name, day, count(*) AS line_count, count(ts) FILTER (status = '200') AS ok_count
FROM parsed_lines WHERE starts_with(file_name, 'access.log') GROUP BY ALL
