SELECT 'charge-rt' AS group_id, topic, "partition", topic || '-' || CAST("partition" AS VARCHAR) AS field,
       max("offset") + 1 AS until_offset
FROM charge_messages GROUP BY topic, "partition"
