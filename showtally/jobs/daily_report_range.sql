-- uses: daily_metrics
SELECT * FROM daily_metrics WHERE processing_date BETWEEN DATE '2024-01-22' AND DATE '2024-03-18'
