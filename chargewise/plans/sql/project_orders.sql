SELECT topic, "partition", "offset", result_code, fee, notify_time, hour, province_code, request_id, is_success
FROM orders
