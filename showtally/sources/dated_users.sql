-- Accounts with their creation time on the business clock.
SELECT *, make_timestamp(created * 1000000) + INTERVAL 8 HOUR AS created_time FROM users
