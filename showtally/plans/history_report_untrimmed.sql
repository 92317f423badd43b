-- uses: host_history, gift_history, auth_history, recharge_history
SELECT day AS processing_date,
    coalesce(new_hosts, 0) AS new_compere,
    coalesce(active_hosts, 0) AS active_compere,
    coalesce(total_hosts, 0) AS total_compere,
    coalesce(recipient, 0) AS recipient,
    coalesce(presenter, 0) AS presenter,
    coalesce(vcy, 0) AS vcy_received,
    coalesce(vfc, 0) AS vfc_received,
    coalesce(registrations, 0) AS user_registered,
    coalesce(login_tokens, 0) AS user_logined,
    coalesce(payers, 0) AS user_recharged,
    coalesce(amount, 0) AS recharged_amount
FROM host_history
FULL JOIN gift_history USING (day)
FULL JOIN auth_history USING (day)
FULL JOIN recharge_history USING (day)
