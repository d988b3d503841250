SELECT hour, province_code, count(*)::BIGINT AS orders FROM orders GROUP BY hour, province_code
