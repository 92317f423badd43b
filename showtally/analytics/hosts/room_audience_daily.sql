-- uses: readable_lines
WITH facts AS (
    SELECT day, string_split(request, '/')[4]::BIGINT AS rid, identity,
        string_split(request, '/')[5][:4] AS deed
    FROM readable_lines
    WHERE status = '200' AND identity <> ''
        AND regexp_matches(request, '^POST /v1/rooms/[0-9]{1,18}/(enter|chat|gifts)[ ?]')
    UNION ALL BY NAME
    SELECT send_time::DATE AS day, compere_id AS rid, t_price FROM income_log
    WHERE money_type = 'vcy' AND t_price > 0 AND compere_id IS NOT NULL AND send_time IS NOT NULL
)
SELECT day, rid, count(DISTINCT identity) AS viewers,
    count(DISTINCT identity) FILTER (deed = 'chat') AS chatters,
    count(DISTINCT identity) FILTER (deed = 'gift') AS givers,
    coalesce(sum(t_price), 0)::DECIMAL(28, 2) AS income, income / nullif(viewers, 0) AS income_per_viewer
FROM facts GROUP BY day, rid
