WITH days AS (
    SELECT DISTINCT rid, start_time::DATE AS day FROM live_histories
    WHERE rid IS NOT NULL AND start_time IS NOT NULL
), streaks AS (
    SELECT f.rid, f.day AS first_day, min(l.day) AS last_day, last_day - first_day + 1 AS length
    FROM days f JOIN days l ON l.rid = f.rid AND l.day >= f.day
    WHERE NOT EXISTS (FROM days d WHERE d.rid = f.rid AND d.day = f.day - 1)
        AND NOT EXISTS (FROM days d WHERE d.rid = l.rid AND d.day = l.day + 1)
    GROUP BY f.rid, f.day
)
SELECT rid, sum(length)::BIGINT AS active_days, max(length) AS longest_streak,
    first(first_day ORDER BY length DESC, first_day) AS longest_start,
    coalesce(max(length) FILTER (last_day = (SELECT max(day) FROM days)), 0) AS current_streak
FROM streaks GROUP BY rid
