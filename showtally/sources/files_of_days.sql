-- The log files that a daily run reads, for each day with a request.
-- uses: readable_lines
WITH archives AS (
    SELECT DISTINCT day,
        strftime(day, 'access.log-%Y%m%d.gz') AS own, strftime(day + 1, 'access.log-%Y%m%d.gz') AS later
    FROM readable_lines
)
SELECT day,
    CASE WHEN own IN (SELECT file_name FROM access_log) THEN own ELSE 'access.log' END AS first_file,
    CASE WHEN own NOT IN (SELECT file_name FROM access_log) THEN NULL
         WHEN later IN (SELECT file_name FROM access_log) THEN later
         ELSE 'access.log' END AS second_file
FROM archives
