SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset")::BIGINT AS records
FROM charge_messages GROUP BY 1, 2
