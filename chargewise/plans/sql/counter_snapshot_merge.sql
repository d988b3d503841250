WITH fresh AS (
  SELECT 'RTC:orders' AS key, '' AS field, CAST(count(*) AS DECIMAL(38,2)) AS v FROM orders
  UNION ALL SELECT 'RTC:succorder', '', CAST(count_if(is_success) AS DECIMAL(38,2)) FROM orders
  UNION ALL SELECT 'RTC:money', '', CAST(coalesce(sum(CASE WHEN is_success THEN fee END), 0) AS DECIMAL(38,2)) FROM orders
  UNION ALL SELECT 'RTC:orderPH', hour, CAST(count(*) AS DECIMAL(38,2)) FROM orders GROUP BY hour
  UNION ALL SELECT 'RTC:moneyPH', hour, CAST(sum(fee) AS DECIMAL(38,2)) FROM orders WHERE is_success GROUP BY hour
  UNION ALL SELECT 'RTC:orderP' || hour, CAST(province_code AS VARCHAR), CAST(count(*) AS DECIMAL(38,2)) FROM orders GROUP BY hour, province_code
  UNION ALL SELECT 'RTC:failorderP' || hour, CAST(province_code AS VARCHAR), CAST(count(*) AS DECIMAL(38,2))
            FROM orders WHERE NOT is_success GROUP BY hour, province_code
), stored AS (
  SELECT DISTINCT key, field,
         CASE WHEN key IN ('RTC:money', 'RTC:moneyPH')
              THEN CAST(round(TRY_CAST(value AS DECIMAL(38,18)), 2) AS DECIMAL(38,2))
              ELSE CAST(CAST(TRY_CAST(value AS DECIMAL(38,18)) AS DECIMAL(38,0)) AS DECIMAL(38,2)) END AS v
  FROM counter_snapshot
), merged AS (
  SELECT key, field, sum(coalesce(v, 0)) AS total FROM (SELECT * FROM stored UNION ALL SELECT * FROM fresh) GROUP BY 1, 2
)
SELECT key, field,
       CASE WHEN key IN ('RTC:money', 'RTC:moneyPH') THEN CAST(CAST(total AS DECIMAL(38,2)) AS VARCHAR)
            ELSE CAST(CAST(total AS DECIMAL(38,0)) AS VARCHAR) END AS value
FROM merged
