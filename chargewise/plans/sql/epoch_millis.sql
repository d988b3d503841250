SELECT topic, "partition", "offset",
       CASE WHEN regexp_full_match(notify_time, '[0-9]{17}')
            THEN epoch_ms(try_strptime(notify_time, '%Y%m%d%H%M%S%g')) END AS notify_ms,
       CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
            THEN epoch_ms(try_strptime(substr(request_id, 1, 17), '%Y%m%d%H%M%S%g')) END AS request_ms
FROM orders
