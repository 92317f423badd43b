-- The app launches that name a device.
-- uses: readable_lines
SELECT identity, ts, day FROM readable_lines WHERE action = 'launch' AND identity <> ''
