-- Each call of the report job with its outcome and, for a daily run, its day.
SELECT run_id, run_time,
    CASE WHEN date_trunc('hour', effective) > run_time THEN 'rejected'
         WHEN argument IS NULL THEN 'daily'
         WHEN argument IN ('summarize', 's') THEN 'history' ELSE 'unrecognized' END AS outcome,
    CASE WHEN outcome = 'daily' THEN effective::DATE - (hour(effective) = 0)::INT END AS processing_date
FROM (SELECT *, coalesce(processing_time, run_time) AS effective FROM report_runs)
