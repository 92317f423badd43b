-- uses: device_launches
WITH cohorts AS (SELECT identity, min(day) AS cohort_day FROM device_launches GROUP BY identity),
ages AS (
    SELECT *, unnest(generate_series((SELECT max(day) FROM device_launches) - cohort_day))::INT AS age_days
    FROM cohorts
)
SELECT cohort_day, age_days, count(*) AS cohort_size, count(day) AS retained,
    retained / cohort_size AS retention
FROM ages a LEFT JOIN (SELECT DISTINCT identity, day FROM device_launches) l
    ON l.identity = a.identity AND day = cohort_day + age_days
GROUP BY cohort_day, age_days
