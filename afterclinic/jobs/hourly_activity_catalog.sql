-- uses: monthly_hourly_rows
SELECT * FROM monthly_hourly_rows
