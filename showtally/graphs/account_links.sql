-- Each account's devices: the active one and those it has logged in from.
-- uses: readable_lines
SELECT uuid, active_device::VARCHAR AS linked FROM users WHERE active_device IS NOT NULL
UNION
SELECT uuid, identity FROM users JOIN readable_lines ON uuid = token[:36]
WHERE action = 'login' AND identity <> ''
