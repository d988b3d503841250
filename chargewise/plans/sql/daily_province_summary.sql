SELECT substr(hour, 1, 8) AS day, province_code, count(*)::BIGINT AS orders,
       count_if(is_success)::BIGINT AS successes,
       CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money
FROM orders GROUP BY 1, 2
