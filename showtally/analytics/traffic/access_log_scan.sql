-- uses: parsed_lines
SELECT file_name, ip_addr, bar, token, stamp AS "time", timezone, request, status, body_size,
    http_referrer, user_agent, forwarded, ts, day
FROM parsed_lines
