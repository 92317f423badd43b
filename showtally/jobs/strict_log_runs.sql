-- uses: parsed_lines, files_of_days, own_file_counts
WITH faults AS (
    SELECT file_name, ts IS NULL AS is_time FROM parsed_lines
    WHERE CASE WHEN ts IS NULL THEN stamp IS NOT NULL
               ELSE action IN ('login', 'launch') AND identity IS NULL END
), runs AS (
    SELECT day, count(*) FILTER (is_time) AS bad_times, count(*) FILTER (NOT is_time) AS bad_tokens,
        min(file_name) AS bad_file
    FROM files_of_days LEFT JOIN faults ON file_name IN (first_file, second_file) GROUP BY day
)
SELECT day, CASE WHEN bad_file IS NULL THEN 'stored' ELSE 'failed' END AS outcome,
    bad_times, bad_tokens, bad_file,
    CASE WHEN bad_file IS NULL THEN own_logins END AS user_logined,
    CASE WHEN bad_file IS NULL THEN own_dau END AS dau
FROM runs JOIN own_file_counts USING (day)
