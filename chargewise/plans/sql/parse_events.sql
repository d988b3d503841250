SELECT topic, "partition", "offset", is_object, service_name, result_code, fee_text, notify_time,
       province_text, request_id
FROM records
