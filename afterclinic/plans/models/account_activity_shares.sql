SELECT user_id, activity_id,
       sum(active_seconds) / sum(sum(active_seconds)) OVER (PARTITION BY user_id) AS share
FROM activity_log JOIN employees USING (user_id)
WHERE activity_id IS NOT NULL AND active_seconds > 0
GROUP BY user_id, activity_id
