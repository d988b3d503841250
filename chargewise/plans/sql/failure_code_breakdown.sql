SELECT hour, result_code, count(*)::BIGINT AS failures FROM orders WHERE NOT is_success GROUP BY 1, 2
