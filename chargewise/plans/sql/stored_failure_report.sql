WITH c AS (SELECT DISTINCT key, field, value FROM counter_snapshot WHERE starts_with(key, 'RTC:failorderP'))
SELECT substr(c.key, 15) AS hour, TRY_CAST(c.field AS INTEGER) AS province_code, d.province_name,
       TRY_CAST(c.value AS BIGINT) AS failures
FROM c LEFT JOIN dictionary d ON d.province_code = TRY_CAST(c.field AS INTEGER)
