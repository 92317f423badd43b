-- uses: readable_lines
SELECT ts, token, day FROM readable_lines
WHERE status = '200' AND starts_with(request, 'POST /v1/passport/')
