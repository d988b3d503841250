SELECT hour, count(*)::BIGINT AS orders,
       count_if(substr(request_id, 1, 10) <> hour)::BIGINT AS cross_hour
FROM orders WHERE length(request_id) >= 10 GROUP BY hour
