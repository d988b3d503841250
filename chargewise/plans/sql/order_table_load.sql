SELECT topic, "partition", "offset", substr(hour, 1, 8) AS day, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrival_day, hour, province_code, fee, is_success
FROM orders
