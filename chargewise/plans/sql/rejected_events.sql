SELECT topic, "partition", "offset", "timestamp", disposition AS reason, txt AS value_text
FROM records
WHERE disposition NOT IN ('accepted', 'filtered')
