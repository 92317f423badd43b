-- uses: own_file_counts, login_identities_daily, dau_daily
SELECT day, own_logins AS old_logins, user_logined AS new_logins, own_dau AS old_dau, dau AS new_dau
FROM own_file_counts JOIN login_identities_daily USING (day) JOIN dau_daily USING (day)
WHERE own_logins <> user_logined OR own_dau <> dau
