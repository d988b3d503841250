SELECT key, value, topic, "partition", "offset", "timestamp", timestampType, count(*) AS copies
FROM charge_messages
GROUP BY ALL
