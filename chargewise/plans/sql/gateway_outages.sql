WITH timed AS (
  SELECT gateway, is_success, fee, epoch_ms(try_strptime(substr(notify_time, 1, 14), '%Y%m%d%H%M%S'))
         + TRY_CAST(substr(notify_time, 15, 3) AS BIGINT) AS ms
  FROM orders WHERE gateway IS NOT NULL AND regexp_full_match(notify_time, '[0-9]{17}')
), numbered AS (
  SELECT *, count_if(is_success) OVER (PARTITION BY gateway ORDER BY ms, is_success DESC ROWS UNBOUNDED PRECEDING) AS run
  FROM timed WHERE ms IS NOT NULL
), successes AS (
  SELECT gateway, run - 1 AS run, ms AS resumed_ms FROM numbered WHERE is_success
)
SELECT gateway, min(ms) AS first_ms, max(ms) AS last_ms, any_value(resumed_ms) AS resumed_ms, count(*)::BIGINT AS failures,
       CAST(sum(fee) AS DECIMAL(28,2)) AS failed_money
FROM numbered LEFT JOIN successes USING (gateway, run)
WHERE NOT is_success GROUP BY gateway, run HAVING count(*) >= 3
