SELECT start_time::DATE AS day, type AS show_type, count(*) AS shows, count(DISTINCT rid) AS hosts
FROM live_histories WHERE start_time IS NOT NULL GROUP BY ALL
