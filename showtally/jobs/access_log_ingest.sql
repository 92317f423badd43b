-- uses: readable_lines
SELECT file_name, ts, day, ip_addr, token, identity, request, status,
    CASE WHEN regexp_full_match(body_size, '[0-9]{1,18}') THEN body_size::BIGINT END AS body_size,
    http_referrer, user_agent, forwarded
FROM readable_lines WHERE starts_with(file_name, 'access.log')
