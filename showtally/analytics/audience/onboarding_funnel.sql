-- uses: readable_lines, device_launches
WITH starts AS (SELECT identity, min(ts) AS start FROM device_launches GROUP BY identity),
sign_ups AS (
    SELECT *, (SELECT min(ts) FROM readable_lines r
               WHERE r.identity = s.identity AND action = 'sign_up'
                   AND ts BETWEEN start AND start + INTERVAL 24 HOUR) AS signed
    FROM starts s
), logins AS (
    SELECT *, EXISTS (FROM readable_lines r
                      WHERE r.identity = s.identity AND action = 'login'
                          AND ts BETWEEN signed AND start + INTERVAL 24 HOUR) AS has_login
    FROM sign_ups s
)
SELECT start::DATE AS start_day, count(*) AS launched, count(signed) AS signed_up,
    count(*) FILTER (has_login) AS logged_in, avg(epoch(signed - start)) AS mean_seconds_to_sign_up
FROM logins GROUP BY 1
