WITH marked AS (
    SELECT *, send_time - lag(send_time) OVER (PARTITION BY uuid, compere_id ORDER BY send_time)
        > INTERVAL 30 SECOND AS opens
    FROM income_log WHERE uuid IS NOT NULL AND compere_id IS NOT NULL AND send_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uuid, compere_id ORDER BY send_time) AS combo
    FROM marked
)
SELECT uuid, compere_id, min(send_time) AS combo_start, max(send_time) AS combo_end, count(*) AS gifts,
    coalesce(sum(t_price) FILTER (money_type = 'vcy'), 0)::DECIMAL(28, 2) AS vcy_value
FROM numbered GROUP BY uuid, compere_id, combo HAVING count(*) >= 3
