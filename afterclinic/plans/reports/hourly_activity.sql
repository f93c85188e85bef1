-- uses: monthly_hourly_rows
SELECT * EXCLUDE (report_month) FROM monthly_hourly_rows WHERE report_month = DATE '2024-06-01'
