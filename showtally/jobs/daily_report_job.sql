-- uses: daily_metrics, own_file_counts
SELECT id, update_time,
    daily_metrics.* EXCLUDE (id)
        REPLACE (coalesce(own_logins, 0) AS user_logined, coalesce(own_dau, 0) AS dau)
FROM (VALUES (DATE '2024-03-02', TIMESTAMP '2024-03-03 00:05:00'),
             (DATE '2024-03-17', TIMESTAMP '2024-03-18 00:05:00'),
             (DATE '2024-03-18', TIMESTAMP '2024-03-18 20:05:00')) last_runs (day, update_time)
JOIN daily_metrics ON processing_date = day
LEFT JOIN own_file_counts USING (day)
