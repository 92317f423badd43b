-- uses: daily_metrics, routed_runs
WITH runs AS (SELECT run_time, processing_date AS day FROM routed_runs WHERE outcome = 'daily')
SELECT id, processing_date,
    (SELECT max(run_time) FROM runs WHERE day = processing_date) AS last_run_time,
    * EXCLUDE (id, processing_date)
FROM daily_metrics
WHERE processing_date >= (SELECT min(day) FROM runs)
    AND processing_date < (SELECT max(run_time)::DATE FROM runs)
    AND processing_date NOT IN (SELECT day FROM runs WHERE run_time::DATE > day)
