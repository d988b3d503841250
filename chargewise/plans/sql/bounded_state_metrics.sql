WITH closing AS (
  SELECT *, CASE WHEN regexp_full_match(hour, '[0-9]{10}') THEN try_strptime(hour, '%Y%m%d%H') END + INTERVAL 25 HOURS AS closes
  FROM orders
)
SELECT hour, province_code, count(*)::BIGINT AS orders, count_if(is_success)::BIGINT AS successes,
       count_if(NOT is_success)::BIGINT AS failures,
       CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(28,2)) AS money,
       count_if(closes IS NULL OR epoch_us("timestamp") >= epoch_us(closes))::BIGINT AS late_orders
FROM closing GROUP BY hour, province_code
