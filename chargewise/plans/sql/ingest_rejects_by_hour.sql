SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS arrival_hour, disposition, count(*)::BIGINT AS records
FROM records GROUP BY 1, 2
