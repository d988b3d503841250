WITH c AS (SELECT DISTINCT key, field, value, TRY_CAST(value AS DECIMAL(38,18)) AS num FROM counter_snapshot),
s AS (
  SELECT coalesce(sum(num) FILTER (WHERE key = 'RTC:orders'), 0) AS orders,
         coalesce(sum(num) FILTER (WHERE key = 'RTC:orderPH'), 0) AS hourly_orders,
         coalesce(sum(num) FILTER (WHERE starts_with(key, 'RTC:orderP') AND key <> 'RTC:orderPH'), 0) AS province_orders,
         coalesce(sum(num) FILTER (WHERE key = 'RTC:succorder'), 0) AS successes,
         coalesce(sum(num) FILTER (WHERE starts_with(key, 'RTC:failorderP')), 0) AS failures,
         coalesce(sum(round(num, 2)) FILTER (WHERE key = 'RTC:money'), 0) AS money,
         coalesce(sum(round(num, 2)) FILTER (WHERE key = 'RTC:moneyPH'), 0) AS hourly_money,
         count(*) FILTER (WHERE key = 'RTC:moneyPH') AS money_hours
  FROM c
)
SELECT 'orders_vs_hourly' AS "check", orders::DECIMAL(38,2) AS left_value, hourly_orders::DECIMAL(38,2) AS right_value,
       orders = hourly_orders AS holds FROM s
UNION ALL SELECT 'hourly_vs_province', hourly_orders::DECIMAL(38,2), province_orders::DECIMAL(38,2),
       hourly_orders = province_orders FROM s
UNION ALL SELECT 'orders_vs_outcomes', orders::DECIMAL(38,2), (successes + failures)::DECIMAL(38,2),
       orders = successes + failures FROM s
UNION ALL SELECT 'money_vs_hourly', money::DECIMAL(38,2), hourly_money::DECIMAL(38,2),
       abs(money - hourly_money) <= money_hours * 0.01 FROM s
