SELECT o.topic, o."partition", o."offset", o.province_code, d.province_name
FROM orders o LEFT JOIN dictionary d USING (province_code)
