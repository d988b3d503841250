SELECT CAST(grouping(hour, province_code) AS INTEGER) AS grain, hour, province_code,
       count(*)::BIGINT AS orders, count_if(is_success)::BIGINT AS successes,
       count_if(NOT is_success)::BIGINT AS failures,
       CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money
FROM orders
GROUP BY ROLLUP (hour, province_code)
