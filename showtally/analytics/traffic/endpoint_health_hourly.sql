-- uses: readable_lines
WITH pieces AS (SELECT *, string_split(request, ' ') AS piece FROM readable_lines)
SELECT date_trunc('hour', ts) AS hour_start,
    CASE WHEN len(piece) = 3 AND NOT list_contains(piece, '')
         THEN piece[1] || ' ' || list_aggregate(
             [regexp_replace(part, '^[0-9]+$', ':id')
              FOR part IN string_split(string_split(piece[2], '?')[1], '/')], 'string_agg', '/')
         ELSE 'other' END AS endpoint,
    count(*) AS requests, count(*) FILTER (status = '200') AS ok,
    count(*) FILTER (regexp_full_match(status, '4[0-9]{2}')) AS client_errors,
    count(*) FILTER (regexp_full_match(status, '5[0-9]{2}')) AS server_errors,
    sum(CASE WHEN regexp_full_match(body_size, '[0-9]{1,12}') THEN body_size::BIGINT ELSE 0 END)::BIGINT
        AS body_bytes
FROM pieces GROUP BY 1, 2
