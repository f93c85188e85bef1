-- uses: hourly_activity
SELECT * FROM hourly_activity WHERE activity_type = 'PAD'
