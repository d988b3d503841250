SELECT DISTINCT topic, "partition", "offset", "timestamp",
       CASE WHEN key IS NOT NULL THEN decode(key) END AS key_text,
       CASE WHEN value IS NOT NULL THEN decode(value) END AS value_text
FROM charge_messages
