SELECT c.hour, c.province_code, d.province_name, c.orders, c.orders - c.failures AS successes, c.failures,
       CAST(c.orders - c.failures AS DOUBLE) / c.orders AS success_rate
FROM (SELECT hour, province_code, count(*)::BIGINT AS orders, count_if(NOT is_success)::BIGINT AS failures
      FROM orders GROUP BY hour, province_code) c
LEFT JOIN dictionary d USING (province_code)
