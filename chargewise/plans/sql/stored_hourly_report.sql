WITH c AS (SELECT DISTINCT key, field, value FROM counter_snapshot)
SELECT o.field AS hour, TRY_CAST(o.value AS BIGINT) AS orders,
       CAST(coalesce(round(TRY_CAST(m.value AS DECIMAL(38,18)), 2), 0) AS DECIMAL(28,2)) AS money
FROM c o LEFT JOIN c m ON m.key = 'RTC:moneyPH' AND m.field = o.field
WHERE o.key = 'RTC:orderPH'
