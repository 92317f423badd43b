-- uses: dated_users
WITH cohorts AS (
    SELECT uuid, created_time::DATE AS created_day, date_trunc('week', created_time)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY date_trunc('week', created_time)) AS accounts
    FROM dated_users
), cells AS (
    SELECT cohort_week, ((complete_time::DATE - created_day) // 7)::INT AS age_weeks, accounts,
        count(DISTINCT uuid) AS payers, sum(money)::DECIMAL(28, 2) AS revenue
    FROM cohorts JOIN payment_history USING (uuid)
    WHERE money IS NOT NULL AND complete_time::DATE >= created_day GROUP BY ALL
)
SELECT *,
    (sum(revenue) OVER (PARTITION BY cohort_week ORDER BY age_weeks))::DECIMAL(28, 2) AS cumulative_revenue,
    cumulative_revenue / accounts AS value_per_account
FROM cells
