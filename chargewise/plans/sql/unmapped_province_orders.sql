SELECT hour, province_code, count(*)::BIGINT AS orders,
       CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money
FROM orders
WHERE province_code NOT IN (SELECT province_code FROM dictionary)
GROUP BY hour, province_code
