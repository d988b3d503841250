WITH t AS (
  SELECT o.*, d.province_name,
         CASE WHEN regexp_full_match(notify_time, '[0-9]{17}')
              THEN epoch_ms(try_strptime(notify_time, '%Y%m%d%H%M%S%g')) END AS notify_ms,
         CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
              THEN epoch_ms(try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g')) END AS request_ms
  FROM orders o LEFT JOIN dictionary d USING (province_code)
)
SELECT topic, "partition", "offset",
       CASE WHEN length(request_id) >= 10 THEN substr(request_id, 1, 10) END AS request_hour,
       1::BIGINT AS orders,
       CAST(CASE WHEN is_success THEN fee ELSE 0 END AS DECIMAL(18,2)) AS money,
       province_name, CASE WHEN is_success THEN 1 ELSE 0 END::BIGINT AS successes,
       CASE WHEN is_success THEN notify_ms - request_ms ELSE 0 END AS duration_ms
FROM t
