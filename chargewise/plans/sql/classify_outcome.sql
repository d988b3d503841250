SELECT topic, "partition", "offset", result_code, is_success FROM orders
