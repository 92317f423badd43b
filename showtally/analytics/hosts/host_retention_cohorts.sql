WITH shows AS (
    SELECT rid, start_time, date_trunc('week', start_time)::DATE AS monday FROM live_histories
    WHERE rid IS NOT NULL AND start_time IS NOT NULL
), cohorts AS (
    SELECT rid, min(start_time)::DATE AS first_day, min(monday) AS cohort_week FROM shows GROUP BY rid
), ages AS (
    SELECT rid, cohort_week,
        EXISTS (FROM income_log WHERE compere_id = rid AND send_time::DATE = first_day) AS gifted_first_day,
        unnest(generate_series(((SELECT max(monday) FROM shows) - cohort_week) // 7))::INT AS age_weeks
    FROM cohorts
)
SELECT cohort_week, gifted_first_day, age_weeks, count(*) AS hosts, count(monday) AS retained,
    retained / hosts AS retention
FROM ages a LEFT JOIN (SELECT DISTINCT rid, monday FROM shows) s
    ON s.rid = a.rid AND monday = cohort_week + 7 * age_weeks
GROUP BY cohort_week, gifted_first_day, age_weeks
