-- The daily report of every day that a report can ask for.
-- uses: host_metrics, gift_daily, registrations_daily, login_identities_daily, recharge_daily
-- uses: total_users, dau_daily
SELECT epoch(day)::BIGINT - 8 * 3600 AS id, day AS processing_date, host_metrics.* EXCLUDE (day),
    coalesce(recipient, 0) AS recipient,
    coalesce(presenter, 0) AS presenter,
    coalesce(vcy_received, 0) AS vcy_received,
    coalesce(vfc_received, 0) AS vfc_received,
    coalesce(user_registered, 0) AS user_registered,
    coalesce(user_logined, 0) AS user_logined,
    coalesce(user_recharged, 0) AS user_recharged,
    coalesce(recharged_amount, 0) AS recharged_amount,
    (SELECT total_user FROM total_users) AS total_user,
    coalesce(dau, 0) AS dau
FROM host_metrics
LEFT JOIN gift_daily USING (day)
LEFT JOIN registrations_daily USING (day)
LEFT JOIN login_identities_daily USING (day)
LEFT JOIN recharge_daily USING (day)
LEFT JOIN dau_daily USING (day)
