-- uses: history_report
SELECT epoch(processing_date)::BIGINT - 8 * 3600 AS id,
    TIMESTAMP '2024-03-18 21:00:00' AS update_time, *
FROM history_report
