SELECT count(*)::BIGINT AS orders FROM orders
