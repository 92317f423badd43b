WITH gifts AS (
    SELECT date_trunc('week', send_time)::DATE AS week_start, t_price,
        unnest(['sender', 'host']) AS side, unnest([uuid, compere_id::VARCHAR]) AS member
    FROM income_log WHERE money_type = 'vcy' AND t_price > 0 AND send_time IS NOT NULL
), totals AS (
    SELECT week_start, side, sum(t_price) AS total,
        row_number() OVER (PARTITION BY week_start, side ORDER BY sum(t_price) DESC)
            <= ceil(count(*) OVER (PARTITION BY week_start, side) / 100) AS is_top
    FROM gifts WHERE member IS NOT NULL GROUP BY week_start, side, member
), distances AS (
    SELECT week_start, side, sum(abs(a.total - b.total)) AS distance
    FROM totals a JOIN totals b USING (week_start, side) GROUP BY ALL
)
SELECT week_start, side, count(*) AS members, sum(total)::DECIMAL(28, 2) AS total_value,
    sum(total) FILTER (is_top) / total_value AS top_percent_share,
    distance / total_value / (2 * members) AS gini
FROM totals JOIN distances USING (week_start, side) GROUP BY week_start, side, distance
