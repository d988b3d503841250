SELECT topic, "partition", "offset", result_code
FROM records
WHERE is_object AND lower(service_name) = 'rechargenotifyreq' AND result_code IS NOT NULL
  AND regexp_matches(result_code, '[^\t\n\x0B\f\r\x{85}\p{Z}]')
