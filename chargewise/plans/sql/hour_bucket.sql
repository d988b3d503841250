SELECT topic, "partition", "offset", notify_time, substr(notify_time, 1, 10) AS hour
FROM records
WHERE is_object AND notify_time IS NOT NULL
