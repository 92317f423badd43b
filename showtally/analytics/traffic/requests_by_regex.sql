-- uses: readable_lines
SELECT ts, token, day FROM readable_lines
WHERE status = '200' AND regexp_matches(request, '^POST /v[0-9]+/passport/login[ ?]|/wallet')
