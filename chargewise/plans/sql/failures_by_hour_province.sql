SELECT hour, province_code, count(*)::BIGINT AS failures
FROM orders WHERE NOT is_success GROUP BY hour, province_code
