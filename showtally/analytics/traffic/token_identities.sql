-- uses: readable_lines
SELECT token,
    CASE WHEN strlen(token) <= 37 THEN 'short' WHEN token LIKE '%.%' THEN 'dotted'
         WHEN token LIKE '%-%' THEN 'hyphenated' ELSE 'unparsed' END AS shape,
    identity, count(*) AS requests
FROM readable_lines WHERE token IS NOT NULL GROUP BY ALL
