SELECT hour, gateway, count_if(NOT is_success)::BIGINT AS failures, count(*)::BIGINT AS orders
FROM orders GROUP BY hour, gateway HAVING count_if(NOT is_success) > 0
