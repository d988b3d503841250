WITH t AS (
  SELECT o.*, d.province_name,
         CASE WHEN regexp_full_match(notify_time, '[0-9]{17}')
              THEN epoch_ms(try_strptime(notify_time, '%Y%m%d%H%M%S%g')) END AS notify_ms,
         CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
              THEN epoch_ms(try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g')) END AS request_ms
  FROM orders o LEFT JOIN dictionary d USING (province_code)
)
SELECT CASE WHEN length(request_id) >= 10 THEN substr(request_id, 1, 10) END AS request_hour,
       province_name, count(*)::BIGINT AS orders,
       CAST(coalesce(sum(CASE WHEN is_success THEN fee ELSE 0 END), 0) AS DECIMAL(28,2)) AS money,
       count_if(is_success)::BIGINT AS successes,
       coalesce(sum(CASE WHEN is_success THEN notify_ms - request_ms ELSE 0 END), 0)::BIGINT AS duration_ms
FROM t GROUP BY 1, 2
