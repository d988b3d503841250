WITH payloads AS (
  SELECT hour, txt, any_value(CASE WHEN is_success THEN fee END) AS earned, count(*) AS copies
  FROM orders GROUP BY hour, txt
)
SELECT hour, sum(copies)::BIGINT AS orders, count(*)::BIGINT AS unique_orders,
       CAST(coalesce(sum(earned * copies), 0) AS DECIMAL(28,2)) AS money,
       CAST(coalesce(sum(earned), 0) AS DECIMAL(28,2)) AS unique_money
FROM payloads GROUP BY hour
