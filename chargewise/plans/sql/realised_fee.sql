SELECT topic, "partition", "offset", is_success,
       CAST(CASE WHEN is_success THEN fee ELSE 0 END AS DECIMAL(18,2)) AS realised_fee
FROM orders
