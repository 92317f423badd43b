SELECT rid, min(start_time)::DATE AS first_day, min(start_time) AS first_start,
    max(start_time) AS last_start, count(*) AS shows, count(DISTINCT start_time::DATE) AS show_days
FROM live_histories WHERE rid IS NOT NULL AND start_time IS NOT NULL GROUP BY rid
