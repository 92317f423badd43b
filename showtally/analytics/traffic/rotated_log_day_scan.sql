-- uses: readable_lines, files_of_days
SELECT day, first_file, second_file,
    count(*) FILTER (file_name IN (first_file, second_file)) AS requests_found,
    count(*) - requests_found AS requests_missed
FROM readable_lines JOIN files_of_days USING (day) GROUP BY day, first_file, second_file
