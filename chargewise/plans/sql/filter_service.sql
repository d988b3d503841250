SELECT topic, "partition", "offset", service_name, result_code
FROM records
WHERE is_object AND lower(service_name) = 'rechargenotifyreq'
