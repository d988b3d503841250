SELECT hour, count(*)::BIGINT AS orders,
       CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money
FROM orders GROUP BY hour
