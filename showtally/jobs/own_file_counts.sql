-- Each day's logins and active users in the files that a daily run reads.
-- uses: readable_lines, files_of_days
SELECT day,
    count(DISTINCT identity) FILTER (action = 'login' AND file_name IN (first_file, second_file))
        AS own_logins,
    count(DISTINCT nullif(identity, '')) FILTER (action = 'launch' AND file_name IN (first_file, second_file))
        AS own_dau
FROM readable_lines JOIN files_of_days USING (day) GROUP BY day
