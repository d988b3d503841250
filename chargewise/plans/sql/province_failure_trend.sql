WITH counted AS (
  SELECT hour, province_code, count(*) AS orders, count_if(NOT is_success) AS failures,
         try_strptime(hour, '%Y%m%d%H') AS clock
  FROM orders WHERE regexp_full_match(hour, '[0-9]{10}') GROUP BY hour, province_code
), compared AS (
  SELECT a.hour, a.province_code, a.orders, a.failures,
         coalesce(sum(b.orders), 0)::BIGINT AS prior_orders, coalesce(sum(b.failures), 0)::BIGINT AS prior_failures
  FROM counted a LEFT JOIN counted b
    ON a.province_code = b.province_code AND b.clock < a.clock AND b.clock >= a.clock - INTERVAL 24 HOURS
  WHERE a.clock IS NOT NULL GROUP BY ALL
)
SELECT hour, province_code, province_name, orders, failures, failures / orders AS failure_rate, prior_orders, prior_failures,
       CASE WHEN prior_orders > 0 THEN prior_failures / prior_orders END AS prior_failure_rate
FROM compared LEFT JOIN dictionary USING (province_code)
