-- uses: log_against_schedule, clinic_days
SELECT l.prov_id, week_start,
       sum(if(activity_hour < first_hour, outside, 0))::BIGINT AS before_seconds,
       sum(if(activity_hour BETWEEN first_hour AND last_hour, outside, 0))::BIGINT AS between_seconds,
       sum(if(activity_hour > last_hour, outside, 0))::BIGINT AS after_seconds,
       sum(if(first_hour IS NULL AND isodow(activity_date) <= 5, outside, 0))::BIGINT
           AS weekday_off_seconds,
       sum(if(first_hour IS NULL AND isodow(activity_date) > 5, outside, 0))::BIGINT
           AS weekend_off_seconds
FROM log_against_schedule l
LEFT JOIN clinic_days d ON d.prov_id = l.prov_id AND scheduled_date = activity_date
GROUP BY ALL
