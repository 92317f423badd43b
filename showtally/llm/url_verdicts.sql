WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
urls AS (
    SELECT row_number() OVER () AS number, page_id,
           CASE WHEN contains(url, '://')
                THEN split_part(split_part(substr(url, strpos(url, '://') + 3), '#', 1), '?', 1)
                ELSE '' END AS rest,
           translate(split_part(rest, '/', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(rest, length(host) + 1) AS path
    FROM pages)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1
