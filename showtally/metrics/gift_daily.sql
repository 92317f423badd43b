-- uses: gift_history
SELECT day, coalesce(recipient, 0) AS recipient, coalesce(presenter, 0) AS presenter,
    coalesce(vcy, 0) AS vcy_received, coalesce(vfc, 0) AS vfc_received
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM gift_history)
LEFT JOIN gift_history USING (day)
