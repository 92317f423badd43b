-- uses: history_report_untrimmed, auth_history
SELECT * FROM history_report_untrimmed WHERE processing_date >= (SELECT min(day) FROM auth_history)
