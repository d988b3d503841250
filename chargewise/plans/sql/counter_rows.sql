SELECT 'RTC:orders' AS key, '' AS field, CAST(count(*) AS VARCHAR) AS value FROM orders
UNION ALL SELECT 'RTC:succorder', '', CAST(count_if(is_success) AS VARCHAR) FROM orders
UNION ALL SELECT 'RTC:money', '', CAST(CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS VARCHAR) FROM orders
UNION ALL SELECT 'RTC:orderPH', hour, CAST(count(*) AS VARCHAR) FROM orders GROUP BY hour
UNION ALL SELECT 'RTC:moneyPH', hour, CAST(CAST(sum(fee) AS DECIMAL(28,2)) AS VARCHAR) FROM orders WHERE is_success GROUP BY hour
UNION ALL SELECT 'RTC:orderP' || hour, CAST(province_code AS VARCHAR), CAST(count(*) AS VARCHAR) FROM orders GROUP BY hour, province_code
UNION ALL SELECT 'RTC:failorderP' || hour, CAST(province_code AS VARCHAR), CAST(count(*) AS VARCHAR)
          FROM orders WHERE NOT is_success GROUP BY hour, province_code
