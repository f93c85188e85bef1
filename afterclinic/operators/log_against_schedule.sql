-- uses: roster_log, scheduled_minutes
SELECT l.*, coalesce(s.scheduled_minutes, 0) <= 0 AS is_outside,
       if(is_outside, seconds, 0) AS outside
FROM roster_log l
LEFT JOIN scheduled_minutes s
  ON s.prov_id = l.prov_id AND scheduled_date = activity_date AND scheduled_hour = activity_hour
