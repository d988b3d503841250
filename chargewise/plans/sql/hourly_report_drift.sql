WITH fresh AS (
  SELECT hour, count(*)::BIGINT AS orders,
         CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money
  FROM orders GROUP BY hour
), stored AS (
  SELECT hour, orders, CAST(money AS DECIMAL(28,2)) AS money FROM hourly_report_store
)
SELECT coalesce(f.hour, s.hour) AS hour, s.orders AS stored_orders, f.orders AS recomputed_orders,
       s.money AS stored_money, f.money AS recomputed_money
FROM fresh f FULL OUTER JOIN stored s ON f.hour = s.hour
WHERE f.hour IS NULL OR s.hour IS NULL OR f.orders IS DISTINCT FROM s.orders OR f.money IS DISTINCT FROM s.money
