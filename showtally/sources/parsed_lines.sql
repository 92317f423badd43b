-- Every log line with its fields, time, identity and action.
WITH split AS (
    SELECT file_name, line, regexp_extract(
        line,
        '^("[^"]*"?|[^ ]*)' || repeat('(?: ("[^"]*"?|[^ ]*))?', 10),
        ['ip_addr', 'bar', 'token', 'stamp', 'timezone', 'request', 'status', 'body_size',
         'http_referrer', 'user_agent', 'forwarded']
    ) AS fields
    FROM access_log
), quoted AS (
    SELECT file_name, line, fields.* FROM split
), unquoted AS (
    SELECT file_name, line,
        nullif(regexp_replace(COLUMNS(* EXCLUDE (file_name, line)), '^"([^"]*)"?$', '\1'), '')
    FROM quoted
), timed AS (
    SELECT *, try_strptime(stamp, '[%d/%b/%Y:%H:%M:%S') AS guess FROM unquoted
)
SELECT * EXCLUDE (guess),
    CASE WHEN strftime(guess, '[%d/%b/%Y:%H:%M:%S') = stamp AND year(guess) > 0 THEN guess END AS ts,
    ts::DATE AS day,
    CASE WHEN strlen(token) <= 37 THEN ''
         WHEN contains(token, '.') THEN string_split(token, '.')[2]
         WHEN contains(token, '-') THEN string_split(token, '-')[-1] END AS identity,
    CASE WHEN status IS DISTINCT FROM '200' THEN NULL
         WHEN starts_with(request, 'POST /v1/passport/reg_device') THEN 'launch'
         WHEN starts_with(request, 'POST /v1/passport/login') THEN 'login'
         WHEN starts_with(request, 'POST /v1/passport/reg_user') THEN 'sign_up' END AS action
FROM timed
