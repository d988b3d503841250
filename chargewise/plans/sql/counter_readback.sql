SELECT DISTINCT CASE key WHEN 'RTC:orderPH' THEN 'orders' ELSE 'money' END AS series, field AS hour,
       TRY_CAST(value AS DOUBLE) AS value
FROM counter_snapshot WHERE key IN ('RTC:orderPH', 'RTC:moneyPH')
