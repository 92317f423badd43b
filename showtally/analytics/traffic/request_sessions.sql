-- uses: readable_lines
WITH marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY identity ORDER BY ts) > INTERVAL 1800 SECOND AS opens
    FROM readable_lines WHERE identity <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY identity ORDER BY ts) AS visit FROM marked
)
SELECT identity, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
    count(*) FILTER (action = 'launch') AS launches, count(DISTINCT ip_addr) AS addresses
FROM numbered GROUP BY identity, visit
