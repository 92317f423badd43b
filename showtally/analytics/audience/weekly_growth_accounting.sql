-- uses: device_launches
WITH active AS (SELECT DISTINCT identity, date_trunc('week', day)::DATE AS monday FROM device_launches),
weeks AS (
    SELECT unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS week_start FROM active
), states AS (
    SELECT week_start, bool_or(monday = week_start) AS this_week,
        bool_or(monday = week_start - 7) AS last_week, bool_or(monday < week_start) AS ever_before
    FROM weeks JOIN active ON monday <= week_start GROUP BY week_start, identity
)
SELECT week_start, count(*) FILTER (this_week) AS active_users,
    count(*) FILTER (this_week AND NOT ever_before) AS new_users,
    count(*) FILTER (this_week AND last_week) AS retained_users,
    count(*) FILTER (this_week AND ever_before AND NOT last_week) AS resurrected_users,
    count(*) FILTER (last_week AND NOT this_week) AS churned_users
FROM states GROUP BY week_start
