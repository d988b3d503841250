SELECT hour, count(*)::BIGINT AS orders FROM orders GROUP BY hour
