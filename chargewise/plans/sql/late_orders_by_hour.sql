SELECT hour, count(*)::BIGINT AS orders,
       sum(CASE WHEN regexp_full_match(hour, '[0-9]{10}') AND try_strptime(hour, '%Y%m%d%H') IS NOT NULL
                THEN CASE WHEN epoch_ms("timestamp") >= epoch_ms(try_strptime(hour, '%Y%m%d%H')) + 3600000 THEN 1 ELSE 0 END
           END)::BIGINT AS late_orders
FROM orders GROUP BY hour
