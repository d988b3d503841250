WITH added AS (
  SELECT o.hour, count(*) AS added_orders, coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS added_money, max("timestamp") AS newest
  FROM orders o LEFT JOIN hourly_report_store s ON o.hour = s.hour
  WHERE s.hour IS NULL OR o."timestamp" > s.updated_at GROUP BY o.hour
)
SELECT hour, (coalesce(s.orders, 0) + coalesce(added_orders, 0))::BIGINT AS orders,
       CAST(CASE WHEN s.hour IS NULL THEN added_money ELSE s.money + coalesce(added_money, 0) END AS DECIMAL(28,2)) AS money,
       coalesce(added_orders, 0)::BIGINT AS added_orders, coalesce(newest, s.updated_at) AS updated_at
FROM hourly_report_store s FULL JOIN added USING (hour)
