-- The log lines that are requests.
-- uses: parsed_lines
SELECT * FROM parsed_lines WHERE ts IS NOT NULL
