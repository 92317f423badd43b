-- uses: dated_users
SELECT created_time::DATE AS day, count(*) AS user_registered
FROM dated_users WHERE created IS NOT NULL GROUP BY 1
