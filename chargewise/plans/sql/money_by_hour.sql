SELECT hour, CAST(sum(fee) AS DECIMAL(28,2)) AS money FROM orders WHERE is_success GROUP BY hour
