WITH fresh AS (
  SELECT hour, count(*)::BIGINT AS orders,
         CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money
  FROM orders GROUP BY hour
)
SELECT hour, orders, money, true AS written FROM fresh
UNION ALL
SELECT s.hour, s.orders, CAST(s.money AS DECIMAL(28,2)), false
FROM hourly_report_store s WHERE s.hour NOT IN (SELECT hour FROM fresh)
