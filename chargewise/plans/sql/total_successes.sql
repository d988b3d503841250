SELECT count_if(is_success)::BIGINT AS successes FROM orders
